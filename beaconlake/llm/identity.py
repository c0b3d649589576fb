"""Document keys and deduplication that tolerate null or duplicate `doc_id` values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.functions import unique_column_name
from beaconlake.llm.columns import sanitized_text

KEY_TYPE = "struct<id:bigint, variant:bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


class DocumentIdentity:
    """Identifies a document by its (`doc_id`, text) pair, which may appear in multiple rows.

    A single scan of the id column checks whether ids are unique and non-null, as expected in a
    clean table. If so, text hashing and the deduplication shuffle are both skipped.
    """

    def __init__(self, documents: DataFrame):
        row_count, distinct_id_count = documents.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        self._ids_are_unique = row_count == distinct_id_count

    @property
    def key(self) -> Column:
        """Non-null document key that sorts by id, nulls last, then by text hash."""
        doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
        variant = (
            F.lit(0).cast("bigint")
            if self._ids_are_unique
            else F.xxhash64(sanitized_text())
        )
        return F.struct(doc_id.alias("id"), variant.alias("variant"))

    def one_row_each(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to one row per document, chosen deterministically."""
        if self._ids_are_unique:
            return documents
        rank_column = unique_column_name(documents, "_copy")
        window = Window.partitionBy(self.key).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        ranked_df = documents.withColumn(rank_column, F.row_number().over(window))
        return ranked_df.filter(F.col(rank_column) == 1).drop(rank_column)
