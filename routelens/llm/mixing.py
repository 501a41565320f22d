"""Mix data sources to target weights using systematic sampling."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    lit,
    xxhash64,
)

from routelens.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    ColumnBuilder,
    join_results,
    document_key,
    select_named,
    unused_column_prefix,
    written_steps,
)
from routelens.llm.words import word_count
from routelens.plans.groups import with_row_number
from routelens.plans.parameters import collect_parameters, create_parameter_df
from routelens.plans.scratch import materialize

Weights = Mapping[str | None, float]

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def compute_source_targets(
    sizes: Mapping[str | None, int], weights: Weights, volume: float, max_epochs: float
) -> dict[str | None, Fraction]:
    """Allocate `volume` times the total size by weight, capping each source at `max_epochs` times its own size.

    Budget above a source's cap is redistributed to the others by weight, or dropped if they are all capped too.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(volume) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            Fraction(max_epochs) * sizes[source],
        )
        words_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


class SourceMixer:
    """Samples whole documents from each source to meet its word target from `compute_source_targets`.

    A document's expected copy count is target / source size. Systematic sampling takes the cumulative sum of these
    counts within a source, adds one random offset, and emits a copy each time the sum crosses an integer, so every
    count is rounded up or down. Documents are sorted by size, so a source misses its target by less than its largest
    document. The result is deterministic for a given `seed` and input, regardless of partitioning.

    Size is the word count of the full text, or 0 for null text. A null source is treated like any other, and sources
    without a weight are excluded. Ids only break ties and may be null. Rows with the same id, text and source each
    count towards the source's size but are sampled together as one unit.
    """

    def __init__(
        self,
        weights: Weights,
        volume: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        if not all(
            0 <= value < math.inf for value in (volume, max_epochs, *weights.values())
        ):
            raise ValueError(
                "weights, volume and max_epochs must be finite and not negative"
            )
        self.weights = weights
        self.volume = volume
        self.max_epochs = max_epochs
        self.seed = seed
        self._size = word_count(text_column)
        # Wrap the source in an array to make the join key null-safe.
        self._key = {
            **document_key(id_column, text_column),
            "source": array(col(source_column).cast("string")),
        }

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add each document's `size` and `copies` in the mix, and its source's `source_size` and `target`."""
        return self._draw(
            docs, lambda result: {name: result[name] for name in _PLAN_COLUMNS}
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows, each repeated according to its copy count."""
        copies_column = f"{unused_column_prefix(docs)}_copies"
        sampled = self._draw(
            docs,
            lambda result: {
                copies_column: array_repeat(lit(0), result["copies"].cast("int"))
            },
        )
        return sampled.withColumn(copies_column, explode(copies_column)).drop(
            copies_column
        )

    def _draw(self, docs: DataFrame, build_columns: ColumnBuilder) -> DataFrame:
        with written_steps(docs.sparkSession) as persist:
            units = materialize(
                select_named(docs, **self._key, size=self._size)
                .groupBy(*self._key, "size")
                .count()
            )
            units = units.withColumn("words", col("size") * col("count"))
            sort_keys = [
                "words",
                xxhash64(*DOCUMENT_KEY_COLUMNS, lit(self.seed)),
                *DOCUMENT_KEY_COLUMNS,
            ]
            ranked = with_row_number(units, ["source"], sort_keys, "place").join(
                self._sources(units), "source"
            )

            def cumulative_extra_copies(rank: Column) -> Column:
                return floor(rank * col("fraction") + col("offset"))

            copies = (
                col("whole")
                + cumulative_extra_copies(col("place"))
                - cumulative_extra_copies(col("place") - 1)
            )
            results = persist(
                ranked.withColumn("copies", copies.cast("long")).select(
                    *self._key, *_PLAN_COLUMNS
                )
            )
        return join_results(docs, self._key, results, build_columns)

    def _sources(self, units: DataFrame) -> DataFrame:
        """Compute each source's target, offset and sampling rate. Decimals keep the sums exact for any row count."""
        totals = collect_parameters(
            units.groupBy("source").agg(F.sum("words")), "sources"
        )
        sizes = {source: size for (source,), size in totals}
        rows = []
        for source, target in compute_source_targets(
            sizes, self.weights, self.volume, self.max_epochs
        ).items():
            full_epochs, fraction = divmod(target / (sizes[source] or 1), 1)
            offset = random.Random(repr((self.seed, source))).randrange(10**15) / 10**15
            rows.append(
                (
                    [source],
                    sizes[source],
                    float(target),
                    full_epochs,
                    float(fraction),
                    offset,
                )
            )
        schema = "source array<string>, source_size long, target double, whole long, fraction double, offset double"
        decimal_columns = {
            name: col(name).cast("decimal(16, 15)") for name in ("fraction", "offset")
        }
        return broadcast(
            create_parameter_df(units.sparkSession, rows, schema).withColumns(
                decimal_columns
            )
        )
