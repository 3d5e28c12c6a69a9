"""DuckDB SQL fragments shared by the plans' ``*_SQL`` constants.

Each rule is implemented directly on the full text, using a different approach from the Spark code,
so that comparing the two results is an independent correctness check.
"""

from tallygrove.sources.tables import PRODUCTS

PRODUCT_LIST = ", ".join(f"'{product}'" for product in PRODUCTS.values())
WHITE_SPACE = r" \t\n\x0B\f\r"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TOKENS_EXPR = (
    r"regexp_extract_all(lower(narrative), "
    r"'(?:\p{L}(?:[''’.]\p{L})+|\p{N}(?:[.,]\p{N})+|[\p{L}\p{M}\p{N}_])+')"
)
TOKEN_FILTER = r"word NOT IN (SELECT word FROM stop_words) AND NOT regexp_matches(word, 'xx|\p{Nd}')"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def log10_positive(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) AND {expr} > 0 THEN log10({expr}) END"


def parse_short_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"THEN try_strptime({expr}, '%m/%d/%y')::DATE END"
    )


PARSED_DATES_CTE = f"""dated AS (
    SELECT *, date_sent_to_company - date_received AS days FROM (
        SELECT * REPLACE ({parse_short_date("date_received")} AS date_received,
                          {parse_short_date("date_sent_to_company")} AS date_sent_to_company),
               date_received AS received_text, date_sent_to_company AS sent_text
        FROM complaints))"""


def cleaned(source: str) -> str:
    """Build the ``cleaned`` CTE: ``source`` rows with a non-null narrative, plus its cleaned text and tokens."""
    return rf"""cleaned AS (
    SELECT *, regexp_extract_all(cleaned, '[^{WHITE_SPACE}]+') AS words FROM (
        SELECT *, coalesce(array_to_string(list_filter(
            regexp_extract_all(regexp_replace(lower(narrative), '[[:punct:]]', '', 'g'),
                               '[\p{{L}}\p{{M}}\p{{N}}]+|[^\p{{L}}\p{{M}}\p{{N}}]+'),
            lambda run: NOT list_contains(short_list, run)), ''), '') AS cleaned
        FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE lexicon = 'short') AS short_list
              FROM {source} WHERE narrative IS NOT NULL)))"""


def _build_suffix_step_sql(
    source: str, suffixes: dict[str, str], condition: str
) -> str:
    """Build SQL that replaces the longest matching suffix when ``condition`` holds.

    ``condition`` can reference the match as ``suffix`` and the rest of the word as ``head``.
    """
    return f"""SELECT word, r1, r2,
               CASE WHEN suffix <> '' AND {condition} THEN head || (MAP {suffixes})[suffix] ELSE w END AS w
        FROM (SELECT *, regexp_extract(w, '({"|".join(suffixes)})$') AS suffix,
                     left(w, length(w) - length(suffix)) AS head FROM {source})"""


# Porter2 whole-word exceptions and suffix replacements for steps 2 to 4.
_STEM_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_R1_PREFIX_PATTERN = "^(gener|commun|arsen|[^aeiouy]*[aeiouy]+[^aeiouy]|.*)"
_SHORT_SYLLABLE_PATTERN = "([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
_STEP_2_CONDITION = (
    "length(head) >= r1 AND (suffix <> 'ogi' OR head LIKE '%l') "
    "AND (suffix <> 'li' OR regexp_matches(head, '[cdeghkmnrt]$'))"
)

# CTEs that add a ``stem`` column to the tokens in ``kept`` by stemming ``word``.
_STEMMING_CTE = rf"""
    marked AS MATERIALIZED (
        SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w,
               length(regexp_extract(w, '{_R1_PREFIX_PATTERN}')) AS r1,
               r1 + length(regexp_extract(w[r1 + 1:], '^([^aeiouy]*[aeiouy]+[^aeiouy]|.*)')) AS r2
        FROM (SELECT DISTINCT word FROM kept)),
    step_1a AS MATERIALIZED (
        SELECT word, r1, r2, CASE
            WHEN w LIKE '%sses' THEN w[:-3]
            WHEN w LIKE '%ied' OR w LIKE '%ies' THEN CASE WHEN length(w) > 4 THEN w[:-3] ELSE w[:-2] END
            WHEN regexp_matches(w, '[aeiouy].*[^us]s$') THEN w[:-2] ELSE w END AS w
        FROM (SELECT * REPLACE (regexp_replace(w, '''s$', '') AS w) FROM marked)),
    step_1b AS MATERIALIZED (
        SELECT word, r1, r2, regexp_replace(CASE
            WHEN suffix LIKE 'eed%' THEN CASE WHEN length(head) >= r1 THEN head || 'ee' ELSE w END
            WHEN suffix = '' OR NOT regexp_matches(head, '[aeiouy]') THEN w
            WHEN regexp_matches(head, '(at|bl|iz)$') THEN head || 'e'
            WHEN regexp_matches(head, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN head[:-2]
            WHEN length(head) = r1 AND regexp_matches(head, '{_SHORT_SYLLABLE_PATTERN}') THEN head || 'e'
            ELSE head END, '(.[^aeiouy])[yY]$', '\1i') AS w
        FROM (SELECT *, regexp_extract(w, '(eed|ed|ing)(ly)?$') AS suffix,
                     left(w, length(w) - length(suffix)) AS head FROM step_1a)),
    step_2 AS MATERIALIZED ({_build_suffix_step_sql("step_1b", _STEP_2_SUFFIXES, _STEP_2_CONDITION)}),
    step_3 AS MATERIALIZED ({_build_suffix_step_sql("step_2", _STEP_3_SUFFIXES, "length(head) >= if(suffix = 'ative', r2, r1)")}),
    step_4 AS MATERIALIZED (
        {_build_suffix_step_sql("step_3", _STEP_4_SUFFIXES, "length(head) >= r2 AND (suffix <> 'ion' OR head[-1] IN ('s', 't'))")}),
    dictionary AS MATERIALIZED (
        SELECT word, coalesce((MAP {_STEM_EXCEPTIONS})[word], replace(CASE
            WHEN length(word) <= 2 THEN word
            WHEN a.w IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed')
                THEN a.w
            WHEN regexp_matches(s.w, '(e|ll)$') AND length(s.w) > s.r2 THEN s.w[:-2]
            WHEN s.w LIKE '%e' AND length(s.w) > s.r1 AND NOT regexp_matches(s.w[:-2], '{_SHORT_SYLLABLE_PATTERN}')
                THEN s.w[:-2]
            ELSE s.w END, 'Y', 'y')) AS stem
        FROM step_4 s JOIN step_1a a USING (word)),
    stems AS MATERIALIZED (SELECT * FROM kept JOIN dictionary USING (word))"""


def build_stems_cte(dataset: str, key_column: str, source: str) -> str:
    """Build CTEs that tokenize, filter and stem the narratives in the training table and ``source``.

    The final CTE is ``stems(dataset, id, product, word, stem)``.
    """
    return f"""kept AS MATERIALIZED (
    SELECT * FROM (
        SELECT 'training' AS dataset, record_id AS id, product, unnest({TOKENS_EXPR}) AS word FROM training_complaints
        UNION ALL SELECT '{dataset}', {key_column}, NULL, unnest({TOKENS_EXPR}) FROM {source})
    WHERE {TOKEN_FILTER}), {_STEMMING_CTE}"""


STEMS_CTE = build_stems_cte("scoring", "problem_id", "scoring_complaints")

# Defines ``newest`` (the latest version of each feed complaint) and ``stems`` for both the feed and training data.
FEED_STEMS_CTE = f"""newest AS MATERIALIZED (
    FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY exported_at DESC) = 1),
    {build_stems_cte("feed", "complaint_id", "newest")}"""

# Adds ``keywords(product, stem, occurrences, rank)`` and ``vocabulary(stem, term_index, products)``.
KEYWORDS_CTE = f"""{STEMS_CTE},
    keywords AS (
        SELECT product, stem, count(*) AS occurrences,
               row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, stem) AS rank
        FROM stems WHERE product IS NOT NULL GROUP BY product, stem QUALIFY rank <= 15),
    vocabulary AS MATERIALIZED (
        SELECT stem, (row_number() OVER (ORDER BY stem) - 1)::INT AS term_index, count(*)::INT AS products
        FROM keywords GROUP BY stem)"""

# ``documents(dataset, id, product, company, state, zip_code)``: the union of labelled and unlabelled complaints.
DOCUMENTS_CTE = """documents AS (
    SELECT 'training' AS dataset, record_id AS id, product, company, state, zip_code
    FROM training_complaints WHERE product IS NOT NULL
    UNION ALL SELECT 'scoring', problem_id, NULL, company, state, zip_code FROM scoring_complaints)"""

# Adds ``counted``: each document with the vocabulary (``terms``) and its term frequencies (``keyword_counts``).
KEYWORD_COUNTS_CTE = f"""{KEYWORDS_CTE}, {DOCUMENTS_CTE},
    counted AS MATERIALIZED (
        SELECT * EXCLUDE (found),
               [len(list_filter(coalesce(found, []), lambda stem: stem = term)) FOR term IN terms] AS keyword_counts
        FROM (SELECT *, (SELECT coalesce(list(stem ORDER BY stem), []) FROM vocabulary) AS terms FROM documents)
        LEFT JOIN (SELECT dataset, id, list(stem) AS found FROM stems GROUP BY ALL) USING (dataset, id))"""

# Aggregate expressions for the near-zero-variance filter, where ``n`` is the row count per distinct feature value.
NEAR_ZERO_VARIANCE_EXPRS = """count(*) AS distinct_values, max(n) AS top_count,
    coalesce(list(n ORDER BY n DESC)[2], 0) AS second_count,
    distinct_values = 1 OR (top_count > 19 * second_count AND 10 * distinct_values <= sum(n)) AS dropped"""

# ``means(experiment, sample_id, sample_mean)``: the mean of each complete sample.
MEANS_CTE = """means AS MATERIALIZED (
    SELECT experiment, sample_id, avg(draw_value) AS sample_mean FROM sample_draws
    WHERE isfinite(draw_value) GROUP BY ALL HAVING count(*) = 40)"""

# ``theory(experiment, population_mean, theoretical_variance)``: theoretical moments for each row of ``experiments``.
THEORETICAL_MOMENTS_CTE = """theory AS (
    SELECT experiment, CASE WHEN exponential THEN 1 / rate WHEN uniform THEN (lower_bound + upper_bound) / 2
                       END AS population_mean,
           CASE WHEN exponential THEN 1 / rate ^ 2 WHEN uniform THEN (upper_bound - lower_bound) ^ 2 / 12
           END / 40 AS theoretical_variance
    FROM (SELECT *, distribution = 'exponential' AND isfinite(rate) AND rate > 0 AS exponential,
                 distribution = 'uniform' AND isfinite(lower_bound) AND isfinite(upper_bound) AS uniform
          FROM experiments))"""

# Defines ``means``, ``theory`` and ``moments``, which holds the observed and theoretical moments per experiment.
MOMENTS_CTE = f"""{MEANS_CTE}, {THEORETICAL_MOMENTS_CTE}, moments AS (
    SELECT experiment, count(sample_id) AS samples, population_mean, avg(sample_mean) AS sample_mean,
           theoretical_variance, var_samp(sample_mean) AS actual_variance
    FROM theory LEFT JOIN means USING (experiment) GROUP BY ALL)"""

# ``csv_records(file_id, number, fields, header)``: records parsed from the delivered files. Record 1 is the header.
CSV_RECORDS_CTE = r"""csv_lines AS MATERIALIZED (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM (
        SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+') AS lines
        FROM complaint_files)),
    csv_fields AS MATERIALIZED (
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) AS number,
               [CASE WHEN field LIKE '"%"' THEN trim(replace(field[2:-2], '""', '"'), ' ' || chr(9)) ELSE field END
                FOR field IN [trim(raw, ' ' || chr(9)) FOR raw IN regexp_extract_all(
                    regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*"|[^",])*),', 1)]] AS fields
        FROM csv_lines WHERE line <> chr(13)),
    csv_records AS MATERIALIZED (
        SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY number) AS header FROM csv_fields)"""


def boxes(source: str, group_by: str) -> str:
    """Build the ``boxes`` CTE: per-group box plot statistics for column ``x`` of ``source``."""
    return f"""boxes AS (
    SELECT {group_by}, count(*) AS n, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
           max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT v.{group_by}, x, q1, q2, q3,
                 x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
          FROM {source} v JOIN (
              SELECT {group_by}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
              FROM {source} GROUP BY {group_by}) q ON v.{group_by} IS NOT DISTINCT FROM q.{group_by} WHERE x IS NOT NULL)
    GROUP BY {group_by}, q1, q2, q3)"""
