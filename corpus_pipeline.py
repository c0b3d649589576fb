"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

Each stage is a function of a session, the documents that the stage before kept, and the corpus
folder. Its result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.bpe import round_trip
from beaconlake.llm.corpus import DOCUMENT_COLUMNS, read_table
from beaconlake.llm.mixing import mix_documents
from beaconlake.llm.queries import TRAINING_RECIPE, quality_model
from beaconlake.llm.simhash import drop_near_duplicates
from beaconlake.llm.substrings import remove_repeated_passages
from beaconlake.llm.vocabulary import Vocabulary
from beaconlake.session import local_options, start_session
from beaconlake.sources.filesystem import Folder
from beaconlake.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail a classifier trained on the labels in `sf_dir`."""
    return quality_model(docs, sf_dir).drop_rejected(docs.select(DOCUMENT_COLUMNS))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each connected component."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, update `n_chars` and drop documents this empties."""
    cleaned = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    is_modified = F.col("n_removed") > 0
    return (
        cleaned.filter(~is_modified | (F.col("n_removed") < F.col("n_words")))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the recipe's weights. A document used in two epochs appears twice."""
    return mix_documents(docs.select(DOCUMENT_COLUMNS), TRAINING_RECIPE).select(
        DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and SHA-256 hash of the decoded text."""
    return round_trip(docs, Vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Every stage ignores columns outside the document schema and returns an empty result for empty
    input. Handling of nulls, empty text and duplicate rows follows the underlying operator.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_into(spark: SparkSession, sf_dir: str, destination: str) -> DataFrame:
    """Like `run`, but checkpoint each stage so an interrupted run can resume.

    Each stage attempt writes to a new directory, whose name is recorded in `<stage>.done` on
    success. Nothing is overwritten, so a different corpus or recipe needs a new destination.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = Folder(spark, destination)
    for name, stage in STAGES:
        if not output_dir.exists(marker := f"{name}.done"):
            attempt_dir = f"{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_dir.path(attempt_dir))
            output_dir.put(marker, attempt_dir)
        docs = spark.read.parquet(output_dir.path(output_dir.get(marker)))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--source", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--destination", required=True, help="where the stages are kept"
    )
    args = parser.parse_args()
    options = local_options(args.local) if args.local else None
    with start_session("corpus pipeline", options) as spark:
        encoded = run_into(spark, args.source, args.destination)
        encoded.agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
