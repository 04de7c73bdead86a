"""Log jobs that read application logs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.logs import files, words
from tallyworks.plans.logs.files import FileLayout
from tallyworks.sources.tables import read_table
from tallyworks.sources.workspace import new_temp_path


def _read_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def log_error_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract uppercased words from all error lines."""
    return words.extract_words_for_level(_read_app_logs(spark, data_dir))


def log_word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word in the logs with its length."""
    return words.compute_word_lengths(_read_app_logs(spark, data_dir))


def log_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per log level to show what errors and warnings are about."""
    return words.count_words_by_level(_read_app_logs(spark, data_dir))


def approx_frequent_error_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in error lines without counting every rare word."""
    return words.find_frequent_words(_read_app_logs(spark, data_dir))


def log_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last 10 log lines and the total line count."""
    return files.get_head_and_tail(_read_app_logs(spark, data_dir))


def log_files_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs to four files, compact and repartition that copy, and return stats per layout."""
    logs_df = _read_app_logs(spark, data_dir)
    output_dir = new_temp_path(spark, "log-layouts")
    stored_df = files.write_layout(
        logs_df, f"{output_dir}/stored", FileLayout(4, balanced=True)
    )
    layouts = {
        "merged": FileLayout(2, balanced=False),
        "balanced_2": FileLayout(2, balanced=True),
        "balanced_6": FileLayout(6, balanced=True),
    }
    return files.compare_layouts(stored_df, output_dir, layouts)
