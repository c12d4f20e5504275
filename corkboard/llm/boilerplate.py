"""Remove boilerplate lines shared by many sites, such as cookie notices and licence footers.

Each line's distinct site count is estimated with a HyperLogLog sketch. Sketches have a fixed size
and are merged before the shuffle, so neither a line on every page nor a site with a third of all
pages causes skew. Estimates too close to the threshold fall back to an exact count, which is cheap
because such lines appear on few sites. Implemented entirely in Spark SQL.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.columns import bind_once, document_key, join_findings
from corkboard.operators.narrowing import filter_by_keys
from corkboard.scratch import materialize, short_lived_scratch

HLL_LG_CONFIG_K = 10

# An estimate is trusted when it is this many standard errors away from the threshold.
STANDARD_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add ``n_lines_removed``.

    Texts are split on line feeds and lines are compared after trimming ASCII whitespace. Blank
    lines are always kept, as are lines found on few sites, however often they repeat there. A null
    site is not counted, but its texts are still cleaned. A null text stays null, and a text that
    contains only boilerplate becomes empty.
    """
    key = document_key(id_column, text_column)
    lines = F.split(text_column, "\n")
    site_hash = F.when(F.col(site_column).isNotNull(), F.xxhash64(site_column))
    pages = docs.select(key, site_hash, F.transform(lines, _hash_line)).toDF(
        "key", "site", "lines"
    )
    with short_lived_scratch() as persist_result:
        occurrences = materialize(pages).selectExpr(
            "key", "site", "posexplode(lines) (number, line)"
        )
        occurrences = occurrences.filter("line IS NOT NULL")
        boilerplate_lines = materialize(find_boilerplate_lines(occurrences, min_sites))
        matches = filter_by_keys(occurrences, boilerplate_lines.select("line"))
        findings = persist_result(
            matches.groupBy("key").agg(F.collect_set("number").alias("numbers"))
        )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        cleaned_text = bind_once(
            lines,
            lambda lines: F.array_join(_drop_lines(lines, finding["numbers"]), "\n"),
        )
        return {
            text_column: F.when(finding.isNull(), F.col(text_column)).otherwise(
                cleaned_text
            ),
            "n_lines_removed": F.zeroifnull(F.array_size(finding["numbers"])).cast(
                "long"
            ),
        }

    return join_findings(docs, key, findings, build_output_columns)


def find_boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Return ``line``, ``n_sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    ``occurrences`` must have the hash columns ``line`` and ``site``. It is scanned twice.
    """
    margin = math.ceil(
        min_sites * STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**HLL_LG_CONFIG_K)
    )
    n_sites = F.col("n_sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", HLL_LG_CONFIG_K))
    approx_counts = occurrences.groupBy("line").agg(estimate.alias("n_sites"))
    candidates = materialize(approx_counts.filter(n_sites >= min_sites - margin))

    is_above_margin = n_sites > min_sites + margin
    borderline_df = filter_by_keys(
        occurrences, candidates.filter(~is_above_margin).select("line")
    )
    exact_counts = borderline_df.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed_lines = exact_counts.filter(n_sites >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .union(confirmed_lines)
    )


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.transform(keep_indices, lambda index: lines[index])
