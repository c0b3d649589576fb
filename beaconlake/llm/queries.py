"""Queries that run each operator on a whole corpus folder with production settings.

Large outputs are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.llm.bpe import round_trip
from beaconlake.llm.chat_layouts import canonical_turns
from beaconlake.llm.chat_template import ChatTemplate
from beaconlake.llm.columns import WHITESPACE_REGEX, sanitized_text
from beaconlake.llm.corpus import in_fold, read_table
from beaconlake.llm.embedding_dedup import find_near_duplicate_vectors
from beaconlake.llm.language import fit_language_model
from beaconlake.llm.mixing import Recipe, mix_documents
from beaconlake.llm.quality import QualityModel, fit_quality_model
from beaconlake.llm.simhash import find_near_duplicate_groups
from beaconlake.llm.substrings import remove_repeated_passages
from beaconlake.llm.token_counts import count_tokens
from beaconlake.llm.top_k import top_k_search
from beaconlake.llm.vocabulary import Vocabulary

NEIGHBOURS = 5
QUERY_STRIDE = 50
CONTEXT_TOKENS = 2048

# Upsample curated sources and lower-resource languages relative to web data, for up to two epochs.
TRAINING_RECIPE = Recipe(
    domains={
        **{f"src{number}": "books" for number in range(10, 15)},
        **{f"src{number}": "science" for number in range(15, 20)},
    },
    domain_weights={"web": 5, "books": 3, "science": 2},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 3},
    corpus_share=0.8,
    max_epochs=2,
)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth id, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_k_search(queries, embeddings, NEIGHBOURS)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, of=4)
    predictions = fit_language_model(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", _flag(is_held_out, "held_out"), "lang_pred", "score"
    )


def quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Fit a quality model on the folder's labels, holding out a third for evaluation."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_quality_model(documents, labels.filter(~_is_quality_audit()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated quality score, excluding `held_out` labels from training."""
    documents = read_table(spark, folder, "documents")
    scored = quality_model(documents, folder).score(documents)
    return scored.select(
        "doc_id", _flag(_is_quality_audit(), "held_out"), "score", "predicted"
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents sampled by `TRAINING_RECIPE`, once per epoch they appear in."""
    return mix_documents(read_table(spark, folder, "documents"), TRAINING_RECIPE)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_lengths(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens, and how much fits in the context window."""
    documents = read_table(spark, folder, "documents")
    return count_tokens(documents, Vocabulary(tokenizer), CONTEXT_TOKENS).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "fitting_chars",
        "fitting_tokens",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return round_trip(documents, Vocabulary(tokenizer)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(
            F.concat_ws(" ", F.col("token_ids").cast("array<string>")), "ids_sha256"
        ),
        _sha256(F.col("decoded"), "decoded_sha256"),
    )


def chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format JSON conversations, parse them back, and return digests of the turns and loss text."""
    formatted = template.format(canonical_turns(records))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return template.read_back(
        formatted.select("conv_id", "formatted", "loss_mask")
    ).select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, ""), "turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256(F.col("loss_text"), "loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as repeats and a digest of the remainder."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = F.trim(F.regexp_replace(sanitized_text(), WHITESPACE_REGEX, " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def _is_quality_audit() -> Column:
    return in_fold(1, of=3)


def _flag(condition: Column, name: str) -> Column:
    return F.coalesce(condition, F.lit(False)).alias(name)


def _sha256(text: Column, name: str) -> Column:
    return F.sha2(text, 256).alias(name)
