"""Finding benchmark items in a corpus, also when their numbers, names and units were changed. Built-in functions only.

Windows of every document are hash-joined with those of the benchmark in two forms: as templates, and word for word,
which also holds where a change of case hides the names. That join has one row per distinct window and only finds
candidates. These are checked against every *pattern* that has their windows: a template, with the slots that hold equal
values. Windows that line up with one pattern form an alignment, which counts only if it fills the slots consistently.

Items that match alike are handled together, as one *family*: those with the same pattern, or those that have a window
word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.expressions import document_key
from tablewright.llm.templates import SLOTS, canonical_forms
from tablewright.operators.joins import broadcast_if_small, salted_join
from tablewright.runtime import materialize, store, unique_name
from tablewright.settings import require_between, require_positive

# The sieve in front of the join is a Bloom filter of at most 2 ** SIEVE_BITS rows, however large the benchmark is.
PREFILTER_BITS = 20
_WINDOW_JOIN_KEYS = ["is_template", "width", "form"]


@dataclass(frozen=True)
class Decontamination:
    """A passage is contaminated if matching windows of ``window`` tokens cover ``min_tokens`` of it, or a whole item.

    Matches belong to one passage while at most a window lies between them, so small edits do not hide a copy. An item
    shorter than a window must occur word for word, and one under ``shortest_item`` tokens cannot be told from chance.
    Slots are fully consistent if each value of the item is always replaced by the same value, and by one of its own.
    A template window that is mostly slots counts only in line with a window of the same item that is not.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        require_positive(self, "window", "min_tokens")
        require_between(self, shortest_item=(1, self.window), min_consistency=(0, 1))

    def inspect(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``contaminated``, ``matched_tokens``, ``reparameterised`` and the ``items`` found.

        ``benchmark`` has ``item_id`` and ``text``. A passage lists every item whose own windows cover enough of it, or
        if none does, all that do so together; items without an id count but are not listed. It is reparameterised if
        one of its matching windows is in no item word for word. Null and empty texts match nothing on either side, and
        repeated rows each get their row.
        """
        rows = docs.select("doc_id", document_key().alias("key")).join(
            self._findings(docs, benchmark), "key", "left"
        )
        return rows.select(
            "doc_id",
            isnotnull("matched_tokens").alias("contaminated"),
            coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
            coalesce("items", array()).alias("items"),
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """The rows of ``docs`` that are not contaminated."""
        key = unique_name("key")
        found = self._findings(docs, benchmark).select(col("key").alias(key))
        return docs.join(found, document_key() == col(key), "left_anti")

    def _findings(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """One row per contaminated document."""
        templates, wordings, families = self._index(benchmark)
        shortest = templates.groupBy(_WINDOW_JOIN_KEYS).agg(
            F.min("length").alias("length")
        )
        hits = store(
            self._hits(docs, shortest.unionByName(wordings, allowMissingColumns=True))
        )
        # Checking slots only takes windows away, so a document that falls short with all of them is clean.
        candidates = store(
            hits.join(
                self._in_passages(hits).select("key").distinct(), "key", "left_semi"
            )
        )
        aligned = self._consistent(candidates.filter("is_template"), templates)
        matches = aligned.unionByName(
            candidates.filter("NOT is_template").select(aligned.columns)
        )
        return (
            self._credit(self._in_passages(matches), families)
            .groupBy("key")
            .agg(
                F.sum("covered").alias("matched_tokens"),
                bool_or("changed").alias("reparameterised"),
                sort_array(_collect_array_union("items")).alias("items"),
            )
        )

    def _index(self, benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The windows of each distinct pattern, the distinct word-for-word windows, and the items of each family."""
        first_use = zip_with(
            "template",
            "words",
            lambda token, word: when(token.isin(*SLOTS), array_position("words", word)),
        )
        item = struct(
            "item_id", size("words").alias("length"), _digest("words").alias("text")
        ).alias("item")
        items = _tokenize_texts(benchmark.select("item_id", "text")).select(
            item, "words", "template", first_use.alias("uses")
        )
        items = materialize(items.withColumn("family", _digest("template", "uses")))
        patterns = items.selectExpr(
            "family", "template", "cast(uses AS array<string>) AS words"
        ).distinct()
        templates = materialize(
            _explode_windows(patterns, [_build_window_shape(True, lit(self.window))])
        )

        width = greatest(
            least(size("words"), lit(self.window)), lit(self.shortest_item)
        )
        wordings = _explode_windows(items, [_build_window_shape(False, width)]).groupBy(
            _WINDOW_JOIN_KEYS
        )
        wordings = wordings.agg(
            F.min("length").alias("length"),
            sort_array(collect_set("item")).alias("items"),
        )
        wordings = materialize(wordings.withColumn("family", _digest("items")))
        sharing = (
            wordings.select("family", "items")
            .distinct()
            .select("family", explode("items").alias("item"))
        )
        return (
            templates,
            wordings.drop("items"),
            materialize(sharing.union(items.select("family", "item").distinct())),
        )

    def _hits(self, docs: DataFrame, known: DataFrame) -> DataFrame:
        """The windows of documents that are ``known``, each once, however many items have it."""
        known = broadcast_if_small(known)
        widths = {self.window} | {
            row.width for row in known.select("width").distinct().collect()
        }
        shapes = [
            _build_window_shape(True, lit(self.window)),
            *(_build_window_shape(False, lit(width)) for width in sorted(widths)),
        ]
        windows = _explode_windows(
            _tokenize_texts(docs.select(document_key().alias("key"), "text")), shapes
        )
        return _prefilter_windows(windows, known).join(known, _WINDOW_JOIN_KEYS)

    def _consistent(self, hits: DataFrame, templates: DataFrame) -> DataFrame:
        """Align ``hits`` with every place in every pattern that has them, and keep those whose slots agree enough."""
        joined_form = array_join("form", " ")
        hits = hits.select("key", "start", "wording", joined_form.alias("found"))
        places = templates.select(struct("*"), joined_form, _is_informative()).toDF(
            "place", "sought", "telling"
        )
        filled = zip_with(
            "place.wording",
            "wording",
            lambda old, new: struct(old.alias("old"), new.alias("new")),
        )
        alignments = (
            salted_join(hits, places, "found", "sought")
            .withColumn("slots", F.filter(filled, lambda slot: slot["old"].isNotNull()))
            .groupBy(
                "key", "place.family", "place.length", col("start") - col("place.start")
            )
            .agg(
                collect_set("start").alias("starts"),
                _collect_array_union("slots").alias("slots"),
                collect_set(when(col("telling"), col("start"))).alias("anchors"),
                _collect_array_union(when(col("telling"), col("slots"))).alias(
                    "anchor_slots"
                ),
            )
        )
        extended = (size("anchors") > 0) & self._agree(col("slots"))
        starts = when(extended, col("starts")).when(
            self._agree(col("anchor_slots")), col("anchors")
        )
        windows = alignments.select(
            "key", "family", "length", explode(starts).alias("start")
        )
        return windows.withColumns(
            {"is_template": lit(True), "width": lit(self.window)}
        )

    def _agree(self, slots: Column) -> Column:
        one_to_one = least(
            size(array_distinct(slots["old"])), size(array_distinct(slots["new"]))
        )
        return one_to_one >= self.min_consistency * size(slots)

    def _in_passages(self, windows: DataFrame) -> DataFrame:
        """Give nearby windows of a document one ``passage``, and keep them if they have ``covered`` enough tokens."""
        along = Window.partitionBy("key").orderBy("start", "width")
        whole = Window.partitionBy("key", "passage")
        start = col("start")
        end = col("start") + col("width")
        return (
            windows.withColumn(
                "reached",
                F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1)),
            )
            .withColumn(
                "passage", count_if(start - col("reached") > self.window).over(along)
            )
            .withColumn(
                "covered",
                F.sum(greatest(end - greatest(start, col("reached")), lit(0))).over(
                    whole
                ),
            )
            .withColumn(
                "needed", least(F.min("length").over(whole), lit(self.min_tokens))
            )
            .filter("covered >= needed")
        )

    def _credit(self, windows: DataFrame, families: DataFrame) -> DataFrame:
        """One row per passage, with its ``items`` and whether any of its windows was ``changed``."""
        passage = ["key", "passage", "covered"]
        changed = bool_or("changed").alias("changed")
        shares = (
            windows.withColumn(
                "changed",
                bool_and("is_template").over(
                    Window.partitionBy("key", "start", "width")
                ),
            )
            .withColumn("tokens", expr("sequence(start, start + width - 1)"))
            .groupBy(*passage, col("family").alias("found"))
            .agg(changed, _collect_array_union("tokens").alias("tokens"))
        )
        enough = size(_collect_array_union("tokens")) >= least(
            "item.length", lit(self.min_tokens)
        )
        alone = collect_set(when(col("enough"), col("item.item_id")))
        together = collect_set("item.item_id")
        return (
            salted_join(materialize(shares), families, "found", "family")
            .groupBy(*passage, "item")
            .agg(changed, enough.alias("enough"))
            .groupBy(passage)
            .agg(
                changed,
                when(bool_or("enough"), alone).otherwise(together).alias("items"),
            )
        )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _digest(*columns: str) -> Column:
    return sha2(to_json(struct(*columns)), 256)


def _is_informative() -> Column:
    """A template that is mostly slots would match any table of figures or list of names."""
    return 2 * size(F.filter("form", lambda token: token.isin(*SLOTS))) <= col("width")


def _build_window_shape(is_template: bool, width: Column) -> Column:
    return struct(lit(is_template).alias("is_template"), width.alias("width"))


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    return texts.select(texts.columns[0], inline(array(canonical_forms(col("text")))))


def _explode_windows(tokens: DataFrame, shapes: list[Column]) -> DataFrame:
    """Every window of each shape, with the first column of ``tokens``: the ``form`` to match and its ``wording``."""
    owner = tokens.columns[0]
    last = size("words") - col("width")
    placed = tokens.select("*", inline(array(shapes)))
    placed = placed.withColumn(
        "start", explode(when(last >= 0, sequence(lit(0), last)))
    )
    return placed.selectExpr(
        owner,
        "is_template",
        "width",
        "start",
        "size(words) AS length",
        "slice(if(is_template, template, words), start + 1, width) AS form",
        "slice(words, start + 1, width) AS wording",
    )


def _prefilter_windows(windows: DataFrame, known: DataFrame) -> DataFrame:
    """Drop nearly all windows that are not ``known`` and none that are, so that only a few can reach a shuffle."""
    windows, known = (
        side.withColumn("hash", xxhash64("form")) for side in (windows, known)
    )
    cell = shiftrightunsigned("hash", 64 - PREFILTER_BITS)
    bits = expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    sieve = known.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    passes = (cell == col("cell")) & (col("bits").bitwiseAND(bits) == bits)
    return windows.join(broadcast(sieve), passes).drop("length", "hash", "cell", "bits")
