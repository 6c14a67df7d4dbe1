"""DuckDB SQL fragments shared by several queries.

They are written for clarity rather than performance.
"""

from askcast.functions import html, porter

# CTEs that parse each response's pagination fields and unnest the items of readable responses.
LANDED_CTES = """
replies AS (
    SELECT *, from_json(CASE WHEN json_valid(payload) THEN payload END, '{
        "items": [{
            "question_id": "BIGINT", "title": "VARCHAR", "body": "VARCHAR",
            "is_answered": "BOOLEAN", "tags": ["VARCHAR"],
            "creation_date": "BIGINT", "last_activity_date": "BIGINT"
        }],
        "has_more": "BOOLEAN", "quota_remaining": "INTEGER"}') AS reply
    FROM search_responses
),
readable AS (
    SELECT * EXCLUDE (payload, reply), reply.items, reply.has_more, reply.quota_remaining,
           len(reply.items)::INTEGER AS item_count
    FROM replies
    WHERE reply.items IS NOT NULL AND reply.has_more IS NOT NULL
      AND reply.quota_remaining IS NOT NULL
),
landed_items AS (
    SELECT * EXCLUDE (item), item.*
    FROM (
        SELECT response_id, feed_id, search_tag, page, fetched_at, unnest(items) AS item,
               generate_subscripts(items, 1)::INTEGER AS item_position
        FROM readable
    )
)"""

# CTEs that deduplicate responses per page and apply the stop conditions. Must follow LANDED_CTES.
KEPT_PAGES_CTES = """
counting AS (
    FROM readable
    QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_id, page)
),
kept AS (
    FROM counting
    WHERE page <= 3 AND has_more AND quota_remaining <> 0
    QUALIFY page = row_number() OVER (PARTITION BY feed_id ORDER BY page)
)"""

# CTE that selects the latest row for each question.
LATEST_QUESTIONS_CTE = """
latest AS (
    FROM questions
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC, search_tag) = 1
)"""

# CTE that extracts the question text from each request delivery, or NULL if it is invalid.
DELIVERIES_CTE = """
deliveries AS (
    SELECT request_id, received_at,
           CASE WHEN json_type(body, '$.data') = 'VARCHAR' THEN body ->> '$.data' END AS question
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM predict_requests)
)"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def apply_cleaning_rule(rule_number: int, text: str) -> str:
    """Return SQL that applies one of the seven cleaning rules to ``text``."""
    if rule_number == 6:
        return f"list_reduce({html.BARE_TAGS}, lambda rest, tag: replace(rest, tag, ''), {text})"
    patterns = {
        1: ["<code>.*?</code>"],
        2: [f"http[^{html.WHITESPACE}]+"],
        3: [f"{tag_prefix}.*?>" for tag_prefix in html.ATTRIBUTE_TAGS],
        4: [r"\n"],
        5: ["-"],
        7: ["[$#=]"],
    }
    replacement = html.CODE_MARKER if rule_number == 1 else ""
    for pattern in patterns[rule_number]:
        text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'gs')"
    return text


def clean_text(text: str) -> str:
    """Return SQL that applies all cleaning rules to ``text`` in order."""
    for rule_number in range(1, 8):
        text = apply_cleaning_rule(rule_number, text)
    return text


def examples_ctes(relation: str) -> str:
    """Build the ``examples`` CTE, which cleans, filters and labels the questions in ``relation``."""
    return f"""
examples AS (
    SELECT * REPLACE (question_id::VARCHAR AS question_id), title || body_clean AS question,
           (is_answered IS TRUE)::BIGINT AS outcome
    FROM (SELECT *, {clean_text("body")} AS body_clean FROM {relation})
    WHERE question_id IS NOT NULL AND title IS NOT NULL AND NOT contains(body_clean, 'Error')
)"""


def exact_split(row_key: str, partition_by: str = "1") -> str:
    """Return SQL that splits each group in hash order: 10% ``test``, 10% ``val``, 80% ``train``."""
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY md5(concat_ws(':', 42, {row_key})))"
    holdout_size = f"round_even(count(*) OVER (PARTITION BY {partition_by}) / 10, 0)"
    return f"""CASE WHEN {rank} <= {holdout_size} THEN 'test'
                    WHEN {rank} <= 2 * {holdout_size} THEN 'val' ELSE 'train' END"""


def random_fraction(seed: str, row_key: str) -> str:
    """Return SQL that maps the leading digits of a seeded MD5 hash to a number in [0, 1)."""
    return f"('0x' || md5('{seed}:' || {row_key})[:13])::BIGINT / pow(16, 13)"


def words(text: str) -> str:
    """Return SQL that splits ``text`` into a list of normalised words."""
    tokens = rf"regexp_split_to_array(coalesce({text}, ''), '[ \t-\r]+')"
    normalized = rf"[regexp_replace(piece, '[^\pL+]', '', 'g') FOR piece IN {tokens}]"
    return f"list_filter({normalized}, lambda kept: kept <> '')"


def lower_case(word: str) -> str:
    """Return SQL for full Unicode lowercasing; DuckDB's lacks the dotted capital I and final sigma rules."""
    with_final_sigma = (
        rf"regexp_replace({word}, '([\p{{Lu}}\p{{Ll}}])Σ($|[\p{{Lo}}+])', '\1ς\2', 'g')"
    )
    return f"lower(replace({with_final_sigma}, 'İ', 'i' || chr(775)))"


def _consonant_vowel_pattern(word: str) -> str:
    return f"""list_reduce(regexp_extract_all({word}, '.'), lambda shape, letter: shape || CASE
        WHEN contains('aeiou', letter) OR (letter = 'y' AND shape LIKE '%c') THEN 'v' ELSE 'c' END,
        '')"""


def _stem_step(source: str, suffixes, rule_expr: str) -> str:
    """Return SQL that splits ``stem`` into ``base`` and its longest matching ``suffix``, then applies a rule."""
    return f"""(
    SELECT word, coalesce({rule_expr}, stem) AS stem
    FROM (
        SELECT *, len(regexp_extract_all(shape, 'vc')) AS m,
               shape LIKE '%cvc' AND NOT contains('wxy', base[-1]) AS cvc
        FROM (
            SELECT *, {_consonant_vowel_pattern("base")} AS shape, stem[length(base) + 1:] AS suffix
            FROM (SELECT *, regexp_replace(stem, '({"|".join(suffixes)})$', '') AS base
                  FROM {source})
        )
    ))"""


def _porter_stems(source: str) -> str:
    def build_suffix_rule(
        replacements: dict[str, str], condition: str
    ) -> tuple[dict, str]:
        return (
            replacements,
            f"CASE WHEN {condition} THEN base || (MAP {replacements})[suffix] END",
        )

    participle_expr = """CASE
        WHEN suffix = 'eed' THEN CASE WHEN m > 0 THEN base || 'ee' END
        WHEN suffix = '' OR shape NOT LIKE '%v%' THEN stem
        WHEN base[-2:] IN ('at', 'bl', 'iz') THEN base || 'e'
        WHEN base[-1] = base[-2] AND shape LIKE '%c' AND NOT contains('lsz', base[-1])
            THEN base[:-2]
        WHEN m = 1 AND cvc THEN base || 'e'
        ELSE base END"""
    steps = [
        build_suffix_rule(porter.PLURALS, "true"),
        (["eed", "ed", "ing"], participle_expr),
        build_suffix_rule({"y": "i"}, "shape LIKE '%v%'"),
        build_suffix_rule(porter.STEP2_SUFFIXES, "m > 0"),
        build_suffix_rule(porter.STEP3_SUFFIXES, "m > 0"),
        build_suffix_rule(
            porter.STEP4_SUFFIXES,
            "m > 1 AND (suffix <> 'ion' OR base[-1] IN ('s', 't'))",
        ),
        build_suffix_rule({"e": ""}, "m > 1 OR (m = 1 AND NOT cvc)"),
        build_suffix_rule({"l": ""}, "m > 1 AND base[-1] = 'l'"),
    ]
    for suffixes, rule_expr in steps:
        source = _stem_step(source, suffixes, rule_expr)
    return source


def _with_stem_buckets(source: str) -> str:
    """Return SQL that adds ``bucket`` using MurmurHash3 (x86, 32-bit, seed 42) with its standard constants."""

    def multiply32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor} % {2**32})"

    def rotate_left(value: str, bits: int) -> str:
        return f"({multiply32(value, 2**bits)} + {value} // {2 ** (32 - bits)})"

    def xor_shift(value: str, bits: int) -> str:
        return f"xor({value}, {value} // {2**bits})"

    def mix_block(hex_digits: str) -> str:
        block = f"('0x0' || {hex_digits}[7:8] || {hex_digits}[5:6] || {hex_digits}[3:4] || {hex_digits}[1:2])"
        return multiply32(rotate_left(multiply32(block, 0xCC9E2D51), 15), 0x1B873593)

    next_state = f"(({rotate_left('xor(state, block)', 13)} * 5 + {0xE6546B64}) % {2**32})::UBIGINT"
    blocks = f"[{mix_block('quad')} FOR quad IN regexp_extract_all(digits, '.{{8}}')]"
    body_hash = f"list_reduce({blocks}, lambda state, block: {next_state}, 42::UBIGINT)"
    final_hash = xor_shift(
        multiply32(
            xor_shift(multiply32(xor_shift("h", 16), 0x85EBCA6B), 13), 0xC2B2AE35
        ),
        16,
    )
    return f"""(
    SELECT word, stem,
           ((hashed - (hashed >> 31) * {2**32} + 3000000000) % 1000)::INTEGER AS bucket
    FROM (
        SELECT *, ({final_hash})::BIGINT AS hashed
        FROM (
            SELECT *, xor(xor({body_hash}, {mix_block("tail")}), strlen(stem)::UBIGINT) AS h
            FROM (
                SELECT *, hex(encode(stem)) AS digits, digits[strlen(stem) // 4 * 8 + 1:] AS tail
                FROM {source}
            )
        )
    ))"""


def stemming_ctes(query: str) -> str:
    """Build the CTEs that tokenise, stem and hash the ``text`` column of ``query``.

    ``docs`` adds the row number ``doc``, ``stems`` holds each stem with its ``position`` and
    ``bucket``, and ``terms`` holds the ``term_count`` per document and bucket.
    """
    long_words = "(SELECT word, word AS stem FROM vocabulary WHERE length(word) > 2)"
    return f"""
docs AS MATERIALIZED (SELECT *, row_number() OVER () AS doc FROM ({query})),
occurrences AS MATERIALIZED (
    SELECT doc, position, {lower_case("word")} AS word
    FROM (
        SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM (SELECT doc, {words("text")} AS words FROM docs)
    )
),
vocabulary AS (SELECT word FROM occurrences EXCEPT SELECT word FROM stop_words),
dictionary AS MATERIALIZED (
    FROM {_porter_stems(long_words)}
    UNION ALL SELECT word, word FROM vocabulary WHERE length(word) <= 2
),
stems AS MATERIALIZED (FROM occurrences JOIN {_with_stem_buckets("dictionary")} USING (word)),
terms AS (SELECT doc, bucket, count(*) AS term_count FROM stems GROUP BY ALL)"""


def idf_cte(documents: str) -> str:
    """Build the ``weights`` CTE, which fits IDF on ``documents``. Must follow ``stemming_ctes``."""
    return f"""
weights AS (
    SELECT bucket::INTEGER AS bucket, (SELECT count(*) FROM {documents}) AS examples,
           if(d >= 5, d, 0) AS doc_freq,
           if(d >= 5, ln(((SELECT count(*) FROM {documents}) + 1) / (d + 1)), 0) AS idf
    FROM range(1000) buckets(bucket)
    LEFT JOIN (
        SELECT bucket, count(*) AS d FROM terms SEMI JOIN {documents} USING (doc) GROUP BY ALL
    ) USING (bucket)
)"""


def scoring_ctes(
    query: str, models_query: str = "FROM saved_models ORDER BY model_id DESC LIMIT 1"
) -> str:
    """Extend ``stemming_ctes`` with ``scored``, the probability and prediction per row and model."""
    return f"""{stemming_ctes(query)},
models AS ({models_query}),
parameters AS (
    SELECT model_id, generate_subscripts(idf, 1) - 1 AS bucket, unnest(idf) AS term_weight,
           unnest(coefficients) AS coefficient
    FROM models
),
sums AS (
    SELECT doc, model_id, sum(term_count * term_weight * coefficient ORDER BY bucket) AS total
    FROM terms JOIN parameters USING (bucket)
    GROUP BY ALL
),
scored AS (
    SELECT *, 1 / (1 + exp(least(-z, 700))) AS probability, (z > 0)::DOUBLE AS prediction
    FROM (
        SELECT docs.*, model_id, intercept + coalesce(total, 0) AS z
        FROM docs JOIN models ON true LEFT JOIN sums USING (doc, model_id)
    )
)"""
