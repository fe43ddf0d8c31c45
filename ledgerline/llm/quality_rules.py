"""Quality rules learned as a decision list over text statistics.

Statistics, learning and verdicts are DataFrame expressions throughout.
Sequential covering grows one rule at a time: a conjunction of thresholds that
singles out bad documents, chosen from counts over the labelled rows that no earlier
rule covers, then pruned on rows held back from growing.  The ordered rules
become one conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

BLANK, SOLID = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS, CAPITALS = "[#*$%&|<>]", "[A-Z]"
WINDOW_WORDS = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

#: What rules may test, as shares of a text's own size.
MEASURES = {
    "symbols per character": "n_symbols / greatest(word_chars, 1)",
    "capitals per character": "n_capitals / greatest(word_chars, 1)",
    "exclamations per word": "n_exclamations / greatest(n_words, 1)",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "repeated lines per line": "n_dup_lines / greatest(n_lines, 1)",
    "repeated words per word": "n_repeat_words / greatest(n_words, 1)",
    "distinct words per word": "n_distinct_words / greatest(n_words, 1)",
    "words": "n_words",
}
STEPS = 24
MAX_RULES, MAX_CONDITIONS = 8, 3
MIN_PRECISION, MIN_COVERED = 0.9, 5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, not at every mention."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur more than once."""
    size = WINDOW_WORDS

    def covered(windows: Column) -> Column:
        # Sorted, equal windows stand side by side; their places are then joined up.
        ordered = F.sort_array(F.transform(windows, lambda w, at: F.struct(w.alias("window"), at.alias("at"))))

        def places(rows: Column) -> Column:
            def twice(row: Column, k: Column) -> Column:
                before = (k > 0) & (F.get(rows, k - 1)["window"] == row["window"])
                return before | F.coalesce(F.get(rows, k + 1)["window"] == row["window"], F.lit(False))

            return F.sort_array(F.transform(F.filter(rows, twice), lambda row: row["at"]))

        def reach(at: Column) -> Column:
            steps = F.transform(at, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - x, F.lit(size))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        repeated = _bind(_bind(ordered, places), reach)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(repeated)

    starts = F.transform(hashes, lambda word, at: F.xxhash64(word, *(F.get(hashes, at + k) for k in range(1, size))))
    return F.when(F.size(hashes) <= size, 0).otherwise(_bind(F.slice(starts, F.lit(1), F.size(hashes) - size + 1), covered))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over every whole text: doc_id and the columns that ``MEASURES`` use.

    Words are runs of characters other than ASCII white space; a null text
    has none.  Only ``doc_id`` and ``text`` are read; repeated rows stay.
    """
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        def more(hashes: Column) -> Column:
            return F.struct(
                F.size(hashes).cast("long").alias("n_words"),
                F.size(F.array_distinct(hashes)).cast("long").alias("n_distinct_words"),
                _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            )

        found = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
        characters = F.length(F.array_join(words, "")).cast("long").alias("word_chars")
        return F.struct(characters, _bind(found, more).alias("of_words"))

    def lines(hashes: Column) -> Column:
        found = F.size(hashes)
        return F.struct(found.cast("long").alias("n_lines"), (found - F.size(F.array_distinct(hashes))).cast("long").alias("n_dup_lines"))

    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(SOLID))
    return documents.select(
        "doc_id",
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(CAPITALS)).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        _bind(F.transform(worded, lambda line: F.xxhash64(line)), lines).alias("_lines"),
        _bind(F.split(text, BLANK), counts).alias("_words"),
    ).select("*", "_lines.*", "_words.word_chars", "_words.of_words.*").drop("_lines", "_words")


@dataclass(frozen=True)
class Condition:
    """One threshold on a measure."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.4g}"


@dataclass
class DecisionList:
    """Ordered rules; a document that meets all conditions of any is bad."""

    rules: list[list[Condition]] = field(default_factory=list)

    def keeps(self) -> Column:
        """Whether a row of text statistics is good, as a conditional expression."""
        verdict = F.when(F.lit(False), F.lit(False))
        for rule in self.rules:
            verdict = verdict.when(_all(rule), F.lit(False))
        return verdict.otherwise(F.lit(True))

    def __str__(self) -> str:
        return "\n".join([*(f"drop if {' and '.join(map(str, rule))}" for rule in self.rules), "keep"])


def _all(rule: list[Condition]) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column()
    return met


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """Add the condition with the best gain until the rule covers few good documents."""
    rule: list[Condition] = []
    names = list(thresholds)
    codes = F.array(*(
        sum((F.when(F.expr(MEASURES[name]) >= cut, 1).otherwise(0) for cut in thresholds[name]), F.lit(0)) for name in names
    ))
    while len(rule) < MAX_CONDITIONS:
        counted = rows.where(_all(rule)).select("bad", F.posexplode(codes).alias("measure", "code"))
        table = {(r["measure"], r["code"]): (r["bad"], r["all"]) for r in counted.groupBy("measure", "code").agg(
            F.sum("bad").alias("bad"), F.count("*").alias("all")).collect()}  # a row for each measure and step
        bad = sum(b for (m, _), (b, _) in table.items() if m == 0)
        total = sum(n for (m, _), (_, n) in table.items() if m == 0)
        if not bad or bad >= 0.995 * total:
            break
        best, gain = None, 0.0
        for m, name in enumerate(names):
            for k, cut in enumerate(thresholds[name], 1):
                high = [sum(x) for x in zip((0, 0), *(v for (n, code), v in table.items() if n == m and code >= k), strict=True)]
                for above, (caught, covered) in ((True, high), (False, (bad - high[0], total - high[1]))):
                    # Documents caught, weighted by how much purer the rule becomes.
                    found = caught * (caught / covered - bad / total) if covered and caught >= MIN_COVERED else 0
                    if found > gain:
                        best, gain = Condition(name, above, cut), found
        if best is None:
            break
        rule.append(best)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], float]:
    """The first conditions of the rule that do best on held-back rows, and their precision."""
    if not rule:
        return [], 0.0
    sums = []
    for k in range(1, len(rule) + 1):
        met = F.when(_all(rule[:k]), 1).otherwise(0)
        sums += [F.sum(met * F.col("bad")), F.sum(met)]
    counts = [x or 0 for x in rows.agg(*sums).first()]
    scores = [(2 * bad - n, -k) for k, (bad, n) in enumerate(zip(counts[::2], counts[1::2], strict=True))]
    keep = -max(scores)[1]
    return rule[: keep + 1], counts[2 * keep] / max(1, counts[2 * keep + 1])


def learn_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn from the documents with a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Without bad documents the list is empty and keeps everything."""
    known = labels.where("quality IN (0, 1)").select("doc_id", F.expr("1 - quality").alias("bad")).distinct()
    rows = stored(statistics.join(known, "doc_id"), "labelled-statistics")
    steps = [k / (STEPS + 1) for k in range(1, STEPS + 1)]
    cuts = rows.where("bad = 1").agg(*(F.percentile_approx(F.expr(m), steps).alias(f"m{k}") for k, m in enumerate(MEASURES.values()))).first()
    thresholds = {name: sorted(set(map(float, cuts[k] or []))) for k, name in enumerate(MEASURES)}
    growing, held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0, F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    found = DecisionList()
    while len(found.rules) < MAX_RULES and thresholds:
        left = rows.where(found.keeps())
        grown = _grow(left.where(growing), thresholds)
        rule, precision = _prune(left.where(held), grown)
        if not grown:
            break
        if precision < MIN_PRECISION:
            # The measure misleads on rows it was not fitted to; go on without it.
            del thresholds[grown[0].measure]
        else:
            found.rules.append(rule)
    return found


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed limits and learned rules on every document."""
    statistics = stored(text_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet")), "text-statistics")
    rules = learn_rules(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.keeps()).alias("kept"),
    )
