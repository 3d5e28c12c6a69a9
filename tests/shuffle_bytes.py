"""Run a semi join with and without a Bloom filter in a dedicated session, and read shuffle bytes from the event log."""

import json
import sys
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import bit_xor, count, xxhash64

from tallygrove.cluster import BROADCAST_CONFIG_KEY
from tallygrove.operators.membership import semi_join
from tallygrove.session import build_session


def shuffle_bytes_by_job_group(event_log: Path) -> Counter[str]:
    group_by_stage, bytes_by_group = {}, Counter()
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            group_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("spark.jobGroup.id")
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            bytes_written = event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            bytes_by_group[group_by_stage[event["Stage ID"]]] += bytes_written
    return bytes_by_group


def main(work_dir: Path) -> None:
    spark = build_session(
        "local[2]",
        {
            BROADCAST_CONFIG_KEY: "1000000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(work_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    lookup_df = spark.range(0, 200_000, 2).selectExpr("concat('word', id) AS word")
    tokens_df = spark.range(3_000_000).selectExpr(
        "id", "concat('word', int(pow(1e6, pmod(hash(id), 1e6) / 1e6))) AS word"
    )
    joins = {
        "plain": lambda: tokens_df.join(lookup_df, "word", "semi"),
        "filtered": lambda: semi_join(tokens_df, lookup_df, "word"),
    }
    results = {}
    event_log = work_dir / spark.sparkContext.applicationId
    for name, join in joins.items():
        spark.sparkContext.setJobGroup(name, name)
        results[name] = join().agg(count("*"), bit_xor(xxhash64("id", "word"))).first()
    spark.stop()
    bytes_by_group = shuffle_bytes_by_job_group(event_log)
    print(
        json.dumps(
            {
                name: {"result": result, "bytes": bytes_by_group[name]}
                for name, result in results.items()
            }
        )
    )


if __name__ == "__main__":
    main(Path(sys.argv[1]))
