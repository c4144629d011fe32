"""Queries that run each corpus operator on its full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.llm import (
    bpe,
    credentials,
    language,
    mixing,
    neighbours,
    quality,
    simhash,
    toxicity,
)
from hoplake.llm.batches import configure_arrow_batch_size
from hoplake.llm.inputs import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    load_multilingual_vocabulary,
)
from hoplake.llm.reputation import (
    RATING_COLUMNS,
    UrlRule,
    filter_urls,
    join_page_labels,
)
from hoplake.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, and all findings' spans.

    A strong finding's span covers its whole match, so an assignment's span starts at its key.
    """
    strong_kinds = credentials.STRONG_KINDS
    kind_order = F.lit([detector.kind for detector in credentials.DETECTORS])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = F.when(kind.isin(*strong_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        span = F.concat_ws(":", kind, start, finding["end"])
        return F.struct(start, F.array_position(kind_order, kind), span.alias("span"))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    linked_findings = F.filter(
        "secrets", lambda finding: finding["partner_start"].isNotNull()
    )
    return credentials.scan_secrets(DOCUMENTS.read(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(linked_findings).cast("long").alias("n_linked"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, with a third of them ``held_out`` from training."""
    docs = DOCUMENTS.read(spark, sf_dir).withColumn("held_out", _is_in_fold(1, 3))
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "familiarity")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    configure_arrow_batch_size(spark)
    vocabulary = load_multilingual_vocabulary()
    ids = F.col("token_ids")
    ids_csv = F.substring_index(F.substr(F.to_json(ids), F.lit(2)), "]", 1)
    return bpe.encode(DOCUMENTS.read(spark, sf_dir), vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(DOCUMENTS.read(spark, sf_dir)).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled (``taken``) per document for a mix the same size as the corpus."""
    plan = mixing.plan_mix(
        DOCUMENTS.read(spark, sf_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and verdict, using cutoffs calibrated per language."""
    metrics = quality.measure_quality(DOCUMENTS.read(spark, sf_dir))
    metrics = materialize(
        metrics.select("doc_id", "lang", *quality.COUNT_COLUMNS, "base_failed")
    )
    labels = LABELS.read(spark, sf_dir).select("doc_id", "quality").distinct()
    holdout = metrics.distinct().join(labels, "doc_id")
    cutoffs = quality.calibrate_cutoffs(holdout, F.col("quality") == 1, F.col("lang"))
    verdicts = quality.apply_cutoffs(metrics, cutoffs, F.col("lang"))
    return verdicts.select(
        "doc_id", *quality.COUNT_COLUMNS[:5], "base_failed", "kept", "reason"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, with a fifth of them ``held_out`` from training."""
    docs = DOCUMENTS.read(spark, sf_dir)
    is_held_out = _is_in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, LABELS.read(spark, sf_dir).filter(~is_held_out)
    )
    prediction = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", prediction)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = EMBEDDINGS.read(spark, sf_dir)
    index = neighbours.build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(
        index, queries, neighbours.tune_search_params(index, queries)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's URL verdict. Labelled pages are bad if toxic or of low quality."""
    configure_arrow_batch_size(spark)
    is_bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    labels = LABELS.read(spark, sf_dir).select("doc_id", is_bad)
    pages = PAGES.read(spark, sf_dir)
    page_labels = join_page_labels(pages, DOCUMENTS.read(spark, sf_dir), labels)
    verdicts = filter_urls(pages.select("page_id", "url"), page_labels, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", *RATING_COLUMNS
    )


def _is_in_fold(fold: int, fold_count: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)
