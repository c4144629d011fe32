"""Build a deduplicated, redacted, source-mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.llm import bpe, credentials, language, mixing, simhash
from hoplake.llm.batches import configure_arrow_batch_size
from hoplake.llm.inputs import DOCUMENTS, load_multilingual_vocabulary
from hoplake.llm.queries import SOURCE_WEIGHTS
from hoplake.location import TempDirectory
from hoplake.scratch import materialize, scratch_folder, scratch_scope

# Smaller than the encoder's default because these tasks also buffer the token ids they write.
_TOKENIZE_BLOCK_WORDS = 2_000_000


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` by leave-one-out classification and drop low-confidence documents."""
    configure_arrow_batch_size(spark)
    return language.filter_by_leave_one_out_confidence(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for affected documents. No rows are dropped."""
    configure_arrow_batch_size(spark)
    scanned_df = credentials.scan_secrets(_select_inputs_with_document(docs, "text"))
    redacted_doc = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", length)
    document = F.when(F.size("secrets") > 0, redacted_doc).otherwise(F.col("document"))
    return scanned_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each."""
    input_df = _select_inputs_with_document(docs, "doc_id", "source", "text")
    plan_df = mixing.plan_mix(input_df, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return mixing.explode_copies(plan_df).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether the round trip is lossless."""
    configure_arrow_batch_size(spark)
    vocabulary = load_multilingual_vocabulary()
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    passthrough_cols = ["doc_id", "lang", "source"]
    hashed_df = docs.withColumn("text_hash", text_hash)
    encoded_df = bpe.encode(
        hashed_df,
        vocabulary,
        [*passthrough_cols, "text_hash"],
        block_words=_TOKENIZE_BLOCK_WORDS,
    )
    token_ids = F.col("token_ids")
    return encoded_df.select(
        *passthrough_cols,
        F.size(token_ids).cast("long").alias("n_tokens"),
        token_ids,
        (F.xxhash64(bpe.decode(token_ids, vocabulary)) == F.col("text_hash")).alias(
            "is_lossless"
        ),
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Each output is deleted once the next is written, so the shared directory holds at most two.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    stages_dir = scratch_folder(spark, "stages")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = TempDirectory.create(stages_dir, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_dir / "rows")
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = output_dir
    return docs


def _select_inputs_with_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a ``document`` struct it won't overwrite."""
    return docs.select(F.struct("*").alias("document"), *input_cols)
