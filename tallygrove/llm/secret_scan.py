"""Detect secrets in text, using regexes for known formats and a randomness score for all others.

Training counts character transitions with Spark, and the scan runs as a single projection in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    elt,
    explode,
    initcap,
    length,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    split,
    stack,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tallygrove.functions.literals import lookup_by_index
from tallygrove.llm.arrays import indices, let
from tallygrove.llm.corpus import distributed_bounded_sample, text_or_empty
from tallygrove.llm.markov import RandomnessModel
from tallygrove.llm.spans import find_matches, redacted, span, drop_nested_spans

# Known secret formats as kind -> (regex, minimum secret length). The capture group holds the secret itself.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
MIN_DISTINCT_CHARS = 6
MIN_LOG_RATIO = 0.5

# Words common in source code identifiers, which the model would not learn from a prose corpus.
CODE_WORDS = """
    abstract access account adapter application array attribute authentication backup buffer builder button cache
    callback channel check class click client column command config connection container context controller count
    create current custom data database default delete dependency development directory display document download
    element engine error event exception execute export factory field file filter format function get global group
    handler header helper http image index input instance interface item java json key length library limit list
    load local lock manager map max message method module name network node number object option output package
    page parameter path policy process product project property provider proxy public query queue request response
    result schema script server service session size source sql static status stream string style support switch
    sync system table task text thread time type update url user utility value version view widget window worker
""".split()
_CODE_SAMPLES = 20_000


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 500, seed: int = 1
) -> DataFrame:
    """Generate ``(sample, is_random)`` training rows from an unlabelled corpus.

    Negative samples are three-word phrases, taken from at most ``max_documents`` documents or from ``CODE_WORDS``
    and formatted as identifiers. Each is paired with a positive sample: its hash in a common key encoding.
    """
    spark = documents.sparkSession
    sampled = distributed_bounded_sample(
        documents.select("doc_id", "text"), max_documents, seed
    )
    plain_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Z]?[a-z]++(?![\w+/-])"), 0
    )
    chunks = let(
        plain_words,
        lambda words: transform(
            indices(size(words), 3), lambda i: F.slice(words, i + 1, 3)
        ),
    )
    prose_phrases = sampled.select(explode(chunks).alias("parts"))
    code_words = [
        lookup_by_index(
            CODE_WORDS, pmod(xxhash64(lit(seed + i), "id"), len(CODE_WORDS))
        )
        for i in range(3)
    ]
    phrases = prose_phrases.union(spark.range(_CODE_SAMPLES).select(array(*code_words)))
    phrase = col("phrase")
    phrase_hash = xxhash64(lit(seed), phrase)
    sample_pair = stack(
        lit(2),
        _synthetic_identifier(phrase, phrase_hash),
        lit(False),
        _random_string(phrase, phrase_hash),
        lit(True),
    )
    return phrases.select(array_join("parts", " ").alias("phrase")).select(
        sample_pair.alias("sample", "is_random")
    )


def _synthetic_identifier(phrase: Column, phrase_hash: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    styles = [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        *[join_words(upper(phrase), separator) for separator in ("", "_")],
        join_words(initcap(phrase), ""),
        concat(
            join_words(phrase, "_"), lit("_"), pmod(shiftright(phrase_hash, 8), 10_000)
        ),
    ]
    return elt(pmod(phrase_hash, len(styles)).cast("int") + 1, *styles)


def _random_string(phrase: Column, phrase_hash: Column) -> Column:
    hexadecimal = md5(phrase)
    base64 = F.base64(unhex(hexadecimal))
    alphanumeric = translate(base64, "+/", "")
    encodings = [
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    return elt(pmod(phrase_hash, len(encodings)).cast("int") + 1, *encodings)


def secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return the spans of all known-format secrets, plus random-looking strings not nested in one of them.

    A span's score is the log-likelihood ratio of its secret. An assignment's span includes the key name.
    """
    known_spans = [_pattern_spans(text, kind, model) for kind in SECRET_PATTERNS]
    candidates = F.filter(
        find_matches(text, CANDIDATE_PATTERN),
        lambda match: _is_candidate_secret(match["value"]),
    )
    scored = transform(
        candidates,
        lambda match: span(
            match, RANDOM_KIND, model.log_likelihood_ratio(match["value"])
        ),
    )
    random_spans = F.filter(
        scored, lambda candidate: candidate["score"] >= min_log_ratio
    )
    return drop_nested_spans(concat(*known_spans, random_spans), list(SECRET_PATTERNS))


def _is_candidate_secret(value: Column) -> Column:
    """Exclude numbers and placeholders such as ``XXXX``, which are unlike identifiers but are not secrets."""
    return value.rlike("[A-Za-z]") & (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARS
    )


def _pattern_spans(text: Column, kind: str, model: RandomnessModel) -> Column:
    pattern, min_length = SECRET_PATTERNS[kind]

    def extract_secret(match: Column) -> Column:
        return regexp_extract(match["value"], pattern, 1)

    valid_matches = F.filter(
        find_matches(text, pattern),
        lambda match: length(extract_secret(match)) >= min_length,
    )
    return transform(
        valid_matches,
        lambda match: span(
            match, kind, model.log_likelihood_ratio(extract_secret(match))
        ),
    )


def find_secrets(
    documents: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's ``doc_id``, sorted secret ``spans`` and ``redacted`` text.

    Rows are processed independently, so duplicates and null ids are preserved. Null or empty text has no
    spans and is returned unchanged. Spans of different kinds may overlap. Text is never truncated,
    and empty input returns no rows.
    """
    with_spans = documents.select(
        "doc_id",
        "text",
        secret_spans(text_or_empty(), model, min_log_ratio).alias("spans"),
    )
    return with_spans.select(
        "doc_id", "spans", redacted(col("text"), col("spans")).alias("redacted")
    )
