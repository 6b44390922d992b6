"""Jobs over the raw labelled mail table ``mail_messages``.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  The cleaning expressions are written once in
``prepare_messages``; Catalyst prunes whatever a job does not use, so a job that
only needs labels never runs the text cleaner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lurekit.functions import clean_corpus_text as corpus_cleaner
from lurekit.operators import labels, lengths, monitoring, prepare, terms
from lurekit.plans import jobs
from lurekit.plans.tables import read_table, work_dir


def mail(spark: SparkSession, base: str, spread: bool = False) -> DataFrame:
    return read_table(spark, base, "mail_messages", spread)


def cleaned_mail(spark: SparkSession, base: str) -> DataFrame:
    """The raw table for jobs that clean text, spread over all cores."""
    return mail(spark, base, spread=True)


def prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare.prepare_messages(cleaned_mail(spark, base))


def distinct_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.distinct_labels(mail(spark, base))


def label_counts(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_counts(mail(spark, base))


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return labels.class_distribution(mail(spark, base))


def label_mapping_audit(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_mapping_audit(mail(spark, base))


def unmapped_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.unmapped_labels(mail(spark, base))


def out_of_range_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.out_of_range_labels(mail(spark, base))


def class_distribution_by_mailbox(spark: SparkSession, base: str) -> DataFrame:
    return labels.class_distribution_by_mailbox(mail(spark, base))


def label_spellings_by_mailbox(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_spellings_by_mailbox(mail(spark, base))


def normalize_labels(spark: SparkSession, base: str) -> DataFrame:
    return prepare.normalize_labels(mail(spark, base))


def clean_corpus_text(spark: SparkSession, base: str) -> DataFrame:
    return cleaned_mail(spark, base).select("msg_id", corpus_cleaner("body").alias("cleaned_text"))


def text_measures(spark: SparkSession, base: str) -> DataFrame:
    return prepare.text_measures(cleaned_mail(spark, base))


def content_tokens(spark: SparkSession, base: str) -> DataFrame:
    return terms.content_tokens(prepared(spark, base))


def prepare_messages(spark: SparkSession, base: str) -> DataFrame:
    return prepared(spark, base)


def training_set(spark: SparkSession, base: str) -> DataFrame:
    return prepare.training_set(prepared(spark, base))


def class_rows(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return prepare.class_rows(prepared(spark, base), k).select(
        "msg_id", "text", "label", "cleaned_text", "text_length", "word_count"
    )


def cleaner_disagreement(spark: SparkSession, base: str) -> DataFrame:
    return prepare.cleaner_disagreement(cleaned_mail(spark, base))


def cleaner_skew_by_class(spark: SparkSession, base: str) -> DataFrame:
    return prepare.cleaner_skew_by_class(cleaned_mail(spark, base))


def empty_cleaned_texts(spark: SparkSession, base: str) -> DataFrame:
    return prepare.empty_cleaned_texts(cleaned_mail(spark, base))


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    return prepare.profile_table(mail(spark, base))


def head_rows(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return prepare.head_rows(mail(spark, base), n)


def preview_cleaned(spark: SparkSession, base: str, chars: int = 200) -> DataFrame:
    return prepare.preview_cleaned(mail(spark, base), chars)


def sample_rows(spark: SparkSession, base: str, n: int = 100, seed: int = 42) -> DataFrame:
    return prepare.training_set(prepare.prepare_messages(prepare.sample_rows(mail(spark, base), n, seed)))


def avg_length_by_class(spark: SparkSession, base: str) -> DataFrame:
    return terms.avg_length_by_class(prepared(spark, base))


def class_corpus(spark: SparkSession, base: str) -> DataFrame:
    return terms.class_corpus(prepared(spark, base))


def length_quantiles_by_class(spark: SparkSession, base: str) -> DataFrame:
    return terms.length_quantiles_by_class(prepared(spark, base))


def vocabulary_size_by_class(spark: SparkSession, base: str) -> DataFrame:
    return terms.vocabulary_size_by_class(prepared(spark, base))


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    return terms.approx_vocabulary_size(prepared(spark, base))


def word_frequencies(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return terms.word_frequencies(prepared(spark, base), k)


def top_words(spark: SparkSession, base: str, n: int = 20, k: int = 1) -> DataFrame:
    return terms.top_words(prepared(spark, base), n, k)


def top_words_per_class(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return terms.top_words_per_class(prepared(spark, base), n)


def top_words_by_mailbox(spark: SparkSession, base: str, n: int = 10, k: int = 1) -> DataFrame:
    return terms.top_words_by_mailbox(prepared(spark, base), n, k)


def top_bigrams_per_class(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return terms.top_bigrams_per_class(prepared(spark, base), n)


def collocations(spark: SparkSession, base: str) -> DataFrame:
    return terms.collocations(prepared(spark, base))


def term_weights(spark: SparkSession, base: str, max_words: int = 100) -> DataFrame:
    return terms.term_weights(prepared(spark, base), max_words)


def approx_top_words(spark: SparkSession, base: str, n: int = 20, k: int = 1) -> DataFrame:
    return terms.approx_top_words(prepared(spark, base), n, k)


def eda_summary(spark: SparkSession, base: str) -> DataFrame:
    return terms.eda_summary(prepared(spark, base))


def prepare_corpus(spark: SparkSession, base: str) -> DataFrame:
    return jobs.prepare_corpus(spark, base)


def export_training_set(spark: SparkSession, base: str) -> DataFrame:
    return jobs.export_training_set(spark, base)


def export_sample(spark: SparkSession, base: str) -> DataFrame:
    return jobs.export_sample(spark, base)


def standardize_sms_export(spark: SparkSession, base: str) -> DataFrame:
    return jobs.standardize_sms_export(spark, base)


def duplicate_exports(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.duplicate_exports(mail(spark, base))


def late_arrivals_by_mailbox(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.late_arrivals_by_mailbox(mail(spark, base))


def phishing_by_sender_domain(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.phishing_by_sender_domain(mail(spark, base))


def attachment_types_by_class(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.attachment_types_by_class(mail(spark, base))


def subject_markers_by_class(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.subject_markers_by_class(mail(spark, base))


def label_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return labels.label_suggestions(mail(spark, base))


def daily_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Length quantiles per day, month and over all, from the stored daily summaries."""
    path = work_dir(spark, "daily-lengths")
    lengths.summarize_days(cleaned_mail(spark, base)).write.parquet(path)
    return lengths.length_profile(spark.read.parquet(path))
