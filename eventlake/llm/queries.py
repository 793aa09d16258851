"""Queries that run each corpus operator on a folder's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from eventlake.llm.decontamination import find_contamination
from eventlake.llm.language import fit_language_model
from eventlake.llm.license_templates import LICENSE_NAMES
from eventlake.llm.licenses import scan_licenses
from eventlake.llm.main_text import extract_main_text
from eventlake.llm.mixing import CorpusMixer
from eventlake.llm.near_duplicates import JaccardJoin
from eventlake.llm.quality import evaluate_quality
from eventlake.llm.sampling import is_held_out
from eventlake.llm.suffix_tree import fit_suffix_tree
from eventlake.llm.tables import read_corpus_table
from eventlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from eventlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    filter_urls,
    fit_url_model,
    has_spam_word,
)

# Fold counts for the classifiers and the language model; one fold is held out from training.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

TOXICITY_THRESHOLD = 0.5

MIXER = CorpusMixer(weights=(5, 2, 1), max_epochs=2)
MIX_BUDGET = 1.5

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "by_consensus")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    results = evaluate_quality(read_corpus_table(spark, folder, "documents"))
    return results.drop("n_lines", "n_capitals", "n_non_letters")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out("doc_id", CLASSIFIER_FOLDS)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("it")
    ).select(
        "doc_id", "held_out", col("it.lang").alias("lang_pred"), "it.score", "it.family"
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the folder's labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels")
    train_labels = labels.filter(~is_held_out("doc_id", CLASSIFIER_FOLDS))
    return fit_toxicity_model(
        read_corpus_table(spark, folder, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scores = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        is_held_out("doc_id", CLASSIFIER_FOLDS).alias("held_out"),
        train_toxicity_model(spark, folder).score("text").alias("score"),
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the corpus mix."""
    plan = MIXER.plan(read_corpus_table(spark, folder, "documents"), [MIX_BUDGET])
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licenses in each document. The base columns cover only the four most common names."""

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return (
        read_corpus_table(spark, folder, "documents")
        .select("doc_id", scan_licenses("text").alias("scan"))
        .withColumn(
            "base",
            F.filter("scan.findings", lambda x: x["template"] < len(LICENSE_NAMES)),
        )
        .select(
            "doc_id",
            "scan.n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("scan.findings.label").alias("labels"),
            zeroifnull(array_max("scan.findings.coverage")).alias("score"),
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the spam model."""
    fields = ("host", "path", "verdict")
    structs = (
        struct(*(lit(value).alias(name) for value, name in zip(rule, fields)))
        for rule in URL_RULES
    )
    rules = spark.tvf.inline(array(*structs))
    pages = read_corpus_table(spark, folder, "pages")
    return filter_urls(pages, rules, fit_url_model(pages, blocked=has_spam_word("url")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_held_out("doc_id", LANGUAGE_MODEL_FOLDS)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        col("root_score").alias("base_score"),
        "score",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Measure benchmark contamination in each document."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return JaccardJoin().groups(read_corpus_table(spark, folder, "documents"))
