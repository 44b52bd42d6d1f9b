"""Build training data from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. All but the last
return documents with the same columns as their input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from channelmill.llm import chosen_path, decontamination, language, lines, mixing
from channelmill.llm.documents import read_table
from channelmill.llm.queries import plan_standard_mix
from channelmill.llm.workspace import Workspace
from channelmill.session import start_session
from channelmill.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' language tags, and drop texts that match no known language."""
    return language.keep_known_languages(docs, language.fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that have no words left."""
    return lines.apply_line_dedup(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return chosen_path.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the data folder's benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the standard mix into word blocks, keyed by shard and slot, each with its document ids."""
    return plan_standard_mix(docs).blocks(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written as Parquet and read by the next stage."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        with workspace.collecting():
            docs = materialize(
                first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
            )
            for _, stage in middle_stages:
                previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
                workspace.release(previous_docs)
            result = last_stage(spark, docs, sf_dir)
        return materialize(result)


def main() -> None:
    """Run the pipeline on a data folder and write its blocks as one file per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    mixing.write_shards(run(start_session("corpus-pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
