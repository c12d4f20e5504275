"""From a table of documents to token ids that are fit to train on.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but
the last preserve their input columns. :func:`run` materializes each stage's output as Parquet in
the shared scratch directory, so losing an executor recomputes part of one stage, not the whole run.

The first stage drops null and empty texts, but every stage handles them, as well as null ids,
duplicate rows, extra columns and empty tables; see the operators' docstrings for details.

When run as a script, it takes the data directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.boilerplate import remove_boilerplate
from corkboard.llm.bpe import Tokenizer
from corkboard.llm.columns import unique_column_name, utf8_bytes
from corkboard.llm.decontamination import drop_contaminated
from corkboard.llm.language import filter_known_languages, learn_profiles
from corkboard.llm.near_duplicates import drop_near_duplicates
from corkboard.llm.queries import read_input
from corkboard.scratch import materialize, release_materialized, short_lived_scratch
from corkboard.session import get_or_create_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    return filter_known_languages(docs, materialize(learn_profiles(docs)))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    cleaned_df = remove_boilerplate(wrapped_df).filter(
        r"n_lines_removed = 0 OR text RLIKE '\\S'"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    output_row = F.when(F.col("n_lines_removed") > 0, updated_row).otherwise(
        F.col("row")
    )
    return cleaned_df.select(F.inline(F.array(output_row)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, threshold=0.8, n_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark"), window_words=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag for lossless decoding."""
    temp_col = unique_column_name(docs, "_coded")
    encoded_df = docs.withColumn(temp_col, Tokenizer.load(spark).round_trip("text"))
    output_columns = {
        "token_ids": encoded_df[temp_col]["ids"],
        "n_tokens": F.size(encoded_df[temp_col]["ids"]).cast("long"),
        "round_trip": encoded_df[temp_col]["decoded"] == utf8_bytes("text"),
    }
    return encoded_df.withColumns(output_columns).drop(temp_col, "text")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized result."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with short_lived_scratch() as materialize_output:
            result_df = materialize_output(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result_df
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
