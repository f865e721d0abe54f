"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Documents and items are normalized to templates: those values become typed placeholders, and case
and punctuation are removed. Matching template windows (n-grams) are found with a hash join. Matches
at the same offset between a document and an item form an alignment, which is accepted only if it
fills the item's slots consistently: each item value must map to a single document value, and
distinct names must remain distinct. Only Spark built-in functions are used.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from riskloom.functions.names import array_of, literal
from riskloom.operators.joins import BROADCAST_BYTES, broadcast_if_small, fits_broadcast
from riskloom.sources.storage import materialize

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, temperature, percentage and currency.
UNITS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft
    foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    sec second seconds min minute minutes hr hour hours day days week weeks month months year years
    mph kph knots ° degree degrees celsius fahrenheit kelvin % percent
    $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()
# Words that are capitalised at the start of a sentence and should not be treated as names.
SENTENCE_OPENERS = """
    a after all also although an and answer are as assume at because before both but by calculate
    can compute consider could determine did do does during each every explain find finally first
    for from given he her here his how however if in is it its later let my next no not now of on
    once or our please question she should since so solve some suppose that the their then there
    these they this those to today was we were what when where which while who why will with would
    write yes yesterday you your
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
_WINDOWS_PER_BLOCK = 256
_BITMAP_CELLS = 1 << 22


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item."""

    window: int = 8
    """Window size in tokens. A shorter item forms a single window of its own length."""
    min_item_tokens: int = 4
    """Shorter items are skipped because they are indistinguishable from ordinary prose."""
    min_fixed_words: int = 3
    """Windows with fewer non-placeholder words match only if their values are also identical."""
    min_tokens: int = 13
    min_coverage: float = 0.6
    """An item matches if at least `min_tokens` tokens, or this fraction of its tokens, match."""
    max_conflicts: float = 0.2
    """Maximum ratio of conflicting values to slots in an alignment."""
    broadcast_bytes: int = BROADCAST_BYTES
    """Broadcast threshold for the benchmark windows. Larger tables use a shuffle join."""


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where a benchmark item occurs anywhere in `text`.

    `matched_tokens` and `coverage` measure how much of the item matched, and `reparameterised`
    indicates whether any of its values changed. Null and empty texts never match. Rows with the
    same `doc_id`, including null, are treated as one document. For duplicate item ids, the best
    match is reported.
    """
    item_windows = materialize(_item_windows(benchmark, rules))
    widths = [
        row[0]
        for row in item_windows.selectExpr("size(item_template)").distinct().collect()
    ]
    doc_windows = _document_windows_by_width(docs, widths or [rules.window])
    if fits_broadcast(item_windows, rules.broadcast_bytes):
        joined = doc_windows.join(broadcast(item_windows), "key")
    else:
        joined = _prefilter_windows(doc_windows, item_windows).join(item_windows, "key")
    hits = joined.filter(
        "template = item_template AND (distinctive OR words = item_words)"
    )

    group_cols = ["doc_id", "item_id", "item_hash", "item_tokens"]
    slots = """filter(transform(template, (kind, at) -> struct(
        item_start + at AS position, kind, item_words[at] AS asked, words[at] AS given
    )), slot -> startswith(slot.kind, '<'))"""
    positions = "sequence(item_start, item_start + size(words) - 1)"
    alignments = hits.groupBy(
        *group_cols, "cased", expr("start - item_start AS shift")
    ).agg(
        expr(f"array_distinct(flatten(collect_set({slots}))) AS slots"),
        expr(f"flatten(collect_set({positions})) AS covered"),
    )
    name_slots = "filter(slots, slot -> slot.kind = '<name>')"
    conflicts = f"{_count_inconsistent_values('slots', 'asked')} + {_count_inconsistent_values(name_slots, 'given')}"
    matches = (
        alignments.filter(f"{conflicts} <= {rules.max_conflicts} * size(slots)")
        .selectExpr(*group_cols, "covered", "slots.asked != slots.given AS changed")
        .selectExpr(
            *group_cols, "changed", "explode(array_distinct(covered)) AS position"
        )
        .groupBy(*group_cols)
        .agg(
            expr("bigint(size(collect_set(position))) AS matched_tokens"),
            expr("any(changed) AS reparameterised"),
        )
        .selectExpr("*", "matched_tokens / item_tokens AS coverage")
        .filter(
            f"matched_tokens >= {rules.min_tokens} OR coverage >= {rules.min_coverage}"
        )
    )
    best = expr("max(struct(coverage, matched_tokens, reparameterised)) AS best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the sorted matching `item_ids`.

    `coverage` is the maximum over matched items, or 0 if there are none. See
    `find_benchmark_matches` for how nulls, empty texts and duplicate ids are handled.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, rules)
        .groupBy(col("doc_id").alias("found_id"))
        .agg(
            expr("sort_array(collect_list(item_id)) AS item_ids"),
            expr("max(coverage) AS coverage"),
            expr("any(reparameterised) AS reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches_by_doc, expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0D) AS coverage",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents matched by `find_benchmark_matches`, preserving all columns."""
    matched_ids = materialize(
        find_benchmark_matches(docs, benchmark, rules).select("doc_id")
    )
    matched_ids = broadcast_if_small(matched_ids, rules.broadcast_bytes)
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build each item's windows in original case, and in lowercase to match lowercased copies."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .selectExpr(
            "*", "xxhash64(text) AS item_hash", "explode(array(true, false)) AS cased"
        )
        .withColumn("tokens", expr(_tokenize_expr("if(cased, text, lower(text))")))
        .filter(f"size(tokens) >= {max(rules.min_item_tokens, 1)}")
    )
    width = f"least({rules.window}, size(words))"
    fixed_word_count = (
        "size(filter(item_template, token -> NOT startswith(token, '<')))"
    )
    return (
        _with_template(items)
        .selectExpr("*", f"explode(sequence(0, size(words) - {width})) AS item_start")
        .selectExpr(
            *("item_id", "item_hash", "cased", "item_start"),
            "size(words) AS item_tokens",
            f"slice(words, item_start + 1, {width}) AS item_words",
            f"slice(template, item_start + 1, {width}) AS item_template",
        )
        .selectExpr(
            "*",
            "xxhash64(item_template) AS key",
            f"{fixed_word_count} >= {rules.min_fixed_words} AS distinctive",
        )
    )


def _document_windows_by_width(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Build all sliding windows of the given widths, using overlapping blocks to limit row size."""
    step = _WINDOWS_PER_BLOCK
    blocks = docs.selectExpr("doc_id", f"{_tokenize_expr('text')} AS whole").selectExpr(
        "doc_id",
        f"""posexplode(transform(
            sequence(0, size(whole), {step}), at -> slice(whole, at + 1, {step + max(widths) - 1})
        )) AS (block, tokens)""",
    )
    # A generator evaluates its input once; a projection would be inlined into each use below.
    templates = _with_template(blocks).selectExpr(
        "doc_id", "block", "inline(array(struct(words, template)))"
    )
    return (
        templates.selectExpr("*", f"explode({array_of(map(str, widths))}) AS width")
        .filter("width <= size(words)")
        .selectExpr(
            "*", f"explode(sequence(0, least({step - 1}, size(words) - width))) AS at"
        )
        .selectExpr(
            "doc_id",
            f"block * {step} + at AS start",
            "slice(words, at + 1, width) AS words",
            "slice(template, at + 1, width) AS template",
        )
        .selectExpr("*", "xxhash64(template) AS key")
    )


def _prefilter_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Drop most non-matching windows before the shuffle, using a broadcast bitmap of item keys."""
    cell = f"pmod(key >> 6, {_BITMAP_CELLS}) AS cell"
    bit = "shiftleft(1L, int(key & 63))"
    bitmap = item_windows.groupBy(expr(cell)).agg(expr(f"bit_or({bit}) AS bits"))
    joined = doc_windows.selectExpr("*", cell).join(broadcast(bitmap), "cell")
    return joined.filter(f"(bits & {bit}) != 0").select(doc_windows.columns)


def _tokenize_expr(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), {literal(_TOKEN_PATTERN)}, 0)"


def _with_template(df: DataFrame) -> DataFrame:
    """Add `words` (lowercased `tokens`) and `template` (`words` with placeholders substituted)."""
    template = rf"""zip_with(tokens, words, (token, word) -> CASE
        WHEN word IN ({_sql_literal_list(UNITS)}) THEN '<unit>'
        WHEN word < ':' OR word IN ({_sql_literal_list(NUMBER_WORDS)}) THEN '<number>'
        WHEN token != word AND word NOT IN ({_sql_literal_list(SENTENCE_OPENERS)})
            AND token RLIKE '^\\p{{Lu}}\\p{{Ll}}' THEN '<name>'
        ELSE word END)"""
    lowercased = df.selectExpr("*", "transform(tokens, token -> lower(token)) AS words")
    return lowercased.selectExpr("*", f"{template} AS template")


def _count_inconsistent_values(slots: str, field: str) -> str:
    """Return the number of distinct slot value pairs minus the distinct values of `field`."""
    pairs = f"transform({slots}, slot -> struct(slot.asked, slot.given))"
    return f"(size(array_distinct({pairs})) - size(array_distinct({slots}.{field})))"


def _sql_literal_list(words: Iterable[str]) -> str:
    return ", ".join(map(literal, words))
