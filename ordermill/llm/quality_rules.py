"""Quality rules kept as a ledger of measurements and failure bits.

Texts are measured once, with built-in functions only and without a shuffle. Each rule owns one bit
of `failure_bits`. A policy is a mask over those bits, so changing the policy or asking what a rule
costs reads the small ledger and never the texts again. `evaluated_bits` records which rules a row
was put to, so a rule that is added later is applied to the stored measurements rather than passed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import SettingsError
from ordermill.llm.frames import let

_WORD_CHAR = r"[^\x20\x09-\x0D]"
_NON_LETTER = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW = 5

# When each rule fails. A rule's position is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "100 * n_capitals > 60 * (word_chars - n_non_letters)",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
}
_RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. A published version never changes; add a new one."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise SettingsError(f"Unknown quality rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_words"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "repeated_lines",
        "odd_word_length",
        "shouting",
        "few_letters",
    ),
)


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending starts cover."""
    fresh = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW))
    )
    return F.aggregate(fresh, F.lit(0), lambda total, words: total + words)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Sorting the items must bring equal keys together."""

    def among(ordered: Column) -> Column:
        def has_twin(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(ordered, i - 1))) | (
                key(item) == key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), among)


def _count_repeated_words(words: Column) -> Column:
    """Words in windows that occur twice. Hashes name the suspects, and the words themselves decide."""

    def at(start: Column) -> list[Column]:
        # Within a lambda, `slice` would copy all the words for each window.
        return [F.get(words, start + step) for step in range(_WINDOW)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*at(start)).cast("long"), 32).bitwiseOR(start)

    def spelled_out(suspect: Column) -> Column:
        start = suspect.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *at(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    suspects = _find_duplicates_by_key(
        F.transform(starts, hash_and_start), lambda suspect: F.shiftright(suspect, 32)
    )
    repeated = _find_duplicates_by_key(
        F.transform(suspects, spelled_out), lambda window: window["words"]
    )
    covered = let(F.sort_array(repeated["start"]), _count_covered_words)
    return F.when(F.size(words) > _WINDOW, covered).otherwise(0)


def _compute_text_metrics(text: Column) -> Column:
    def measure(parts: Column) -> Column:
        pieces, lines = parts["pieces"], parts["lines"]
        words = F.array_remove(pieces, "")
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - (F.size(pieces) - 1),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_lines": F.size(lines),
            "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Splitting at one character is several times faster than matching each word.
    pieces = F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR))
    return let(F.struct(pieces.alias("pieces"), lines.alias("lines")), measure)


def _failure_bits() -> Column:
    return sum(
        F.when(F.expr(fails), _RULE_BITS[name]).otherwise(0)
        for name, fails in RULES.items()
    ).cast("long")


def _with_rule_bits(rows: DataFrame, failures: Column) -> DataFrame:
    evaluated = F.lit(sum(_RULE_BITS[name] for name in RULES)).cast("long")
    return rows.withColumns({"failure_bits": failures, "evaluated_bits": evaluated})


def _backfill_rule_bits(ledger: DataFrame) -> DataFrame:
    """The ledger with the bits of rules that are younger than its rows. Stored bits stand."""
    missed = _failure_bits().bitwiseAND(F.bitwise_not("evaluated_bits"))
    return _with_rule_bits(ledger, F.col("failure_bits").bitwiseOR(missed))


def build_quality_metrics(
    documents: DataFrame, carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """For each row, the `carry` columns, the measurements of its whole `text` and the rules' bits.

    A null or empty text measures 0 throughout and fails only `too_few_words`. Repeated rows and null
    ids are measured like any others, other columns are ignored, and no rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Behind a generator, the measurements are not computed again for each filter that uses them.
    measured = documents.select(*carry, F.inline(F.array(_compute_text_metrics(text))))
    return _with_rule_bits(measured, _failure_bits())


def write_quality_metrics(
    documents: DataFrame, path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the ledger to a new folder, and return it as read from there."""
    ledger = build_quality_metrics(documents, carry)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def _rule_names(bits: Column) -> Column:
    names = [
        F.when(bits.bitwiseAND(bit) != 0, name) for name, bit in _RULE_BITS.items()
    ]
    return F.concat_ws(",", *names)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """The ledger with the verdict `kept`, the `failed_rules` behind it and the `policy_version`."""
    return _backfill_rule_bits(ledger).withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": _rule_names(policy.failures()),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """For each rule of the policy that rejects anything: what fails it, and what fails it alone.

    `n_regained` documents with `words_regained` words would return if the rule were dropped.
    `always_with` names the rules that every one of its failures also fails, which make it redundant.
    """
    patterns = (
        _backfill_rule_bits(ledger)
        .groupBy(policy.failures().alias("bits"))
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    )
    bits, bit = F.col("bits"), F.col("bit")
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(_RULE_BITS[name]).alias("bit"))
        for name in RULES
    ]
    failing = patterns.select("*", F.inline(F.array(*rules))).filter(
        bits.bitwiseAND(bit) != 0
    )
    return failing.groupBy("rule").agg(
        F.sum("documents").alias("n_failed"),
        F.sum(F.when(bits == bit, F.col("documents")).otherwise(0)).alias("n_regained"),
        F.sum(F.when(bits == bit, F.col("words")).otherwise(0)).alias("words_regained"),
        _rule_names(F.bit_and(bits.bitwiseXOR(bit))).alias("always_with"),
    )


def filter_by_policy(documents: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """The rows that the policy keeps, with all their columns whatever their names, in one scan."""
    ledger = build_quality_metrics(documents, [F.struct("*").alias("document")])
    return ledger.filter(policy.keeps()).select("document.*")
