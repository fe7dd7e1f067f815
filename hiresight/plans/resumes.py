"""Resume screening jobs over a landing folder's ``resume_files`` listing.

``resume_files`` is a landed listing of a drop folder (path, modification
time, length, bytes). The jobs screen the files directly inside
:data:`~hiresight.sources.resumes.DROP_FOLDER` against the default taxonomy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.functions.text import candidate_name, first_email, text_lines
from hiresight.operators import screening
from hiresight.session import run_dir
from hiresight.sources import resumes as files
from hiresight.sources import storage
from hiresight.sources.csv_export import read_csv, write_csv
from hiresight.sources.tables import read_table

RANKING_FOLDER = "candidate_match_ranking"

RANKING_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("file", T.StringType()),
    T.StructField("candidate_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("match_score", T.IntegerType()),
    T.StructField("max_score", T.IntegerType()),
    T.StructField("match_pct", T.DoubleType()),
    T.StructField("must_have_matched", T.StringType()),
    T.StructField("must_have_missing", T.StringType()),
    T.StructField("good_to_have_matched", T.StringType()),
    T.StructField("good_to_have_missing", T.StringType()),
])


def listed_files(spark: SparkSession, data_dir: str, folder: str = files.DROP_FOLDER) -> DataFrame:
    """Listed resume files of the landed listing, with their bytes and extension."""
    return files.list_resume_files(read_table(spark, data_dir, "resume_files"), folder)


def readable_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, text`` of every readable listed file."""
    return (files.screened_texts(listed_files(spark, data_dir))
            .filter(F.col("error").isNull()).select("file", "text"))


def scan_resume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported resume files directly inside the drop folder."""
    return files.scan_resume_files(read_table(spark, data_dir, "resume_files"))


def decode_resume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the listed txt and md files."""
    return files.decode_resume_text(listed_files(spark, data_dir))


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text layer of the listed PDFs, flagging unreadable files."""
    return files.extract_pdf_text(listed_files(spark, data_dir))


def extract_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate name from each readable resume."""
    return readable_texts(spark, data_dir).select("file", candidate_name(F.col("text")).alias("name"))


def extract_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """First email address in each readable resume."""
    return readable_texts(spark, data_dir).select("file", first_email(F.col("text")).alias("email"))


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.with_skill_hits(readable_texts(spark, data_dir))


def match_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each taxonomy skill occurs in each readable resume."""
    return screening.match_skills(_hits(spark, data_dir))


def match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched weight, maximum and percentage per readable resume."""
    return screening.match_score(_hits(spark, data_dir))


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and missing skills per category for each readable resume."""
    return screening.skill_gaps(_hits(spark, data_dir))


def skill_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readable resumes match each taxonomy skill."""
    return screening.skill_match_rates(_hits(spark, data_dir))


def screen_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening record of every listed file; unreadable PDFs become error rows."""
    return screening.screen_resumes(listed_files(spark, data_dir))


def rank_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rank of every screened file by match percentage."""
    return screening.rank_resumes(screen_resumes(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, name, percentage and per-category matched counts per file."""
    return screening.coverage_summary(screening.ranked_records(screen_resumes(spark, data_dir)))


def match_result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each screening record as a JSON object."""
    return screening.match_result_json(screen_resumes(spark, data_dir))


def screen_single_file(spark: SparkSession, path: str) -> DataFrame:
    """Screen one file of any extension (PDF when the name ends in .pdf) and
    return its record as JSON; an unreadable file gives an error record."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    listed = files.read_contents(files.list_stored_files(spark, path)).select(
        "path", "content", name.alias("file"),
        F.when(F.lower(name).endswith(".pdf"), F.lit(files.PDF_EXTENSION)).otherwise(F.lit(files.TEXT_EXTENSIONS[0])).alias("ext"))
    return screening.match_result_json(screening.screen_resumes(listed))


def write_ranking(ranked: DataFrame, output_dir: str) -> DataFrame:
    """Write the ranking CSV folder of ranked records under ``output_dir`` and
    read it back typed."""
    path = f"{output_dir}/{RANKING_FOLDER}"
    write_csv(screening.ranking_rows(ranked), path)
    spark = ranked.sparkSession
    text = tuple(f.name for f in RANKING_SCHEMA.fields if isinstance(f.dataType, T.StringType))
    return read_csv(spark, path, RANKING_SCHEMA, non_null_text=text)


def export_ranking(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank the screened resumes and write the eleven-column ranking CSV."""
    ranked = screening.ranked_records(screen_resumes(spark, data_dir))
    return write_ranking(ranked, output_dir or run_dir(spark, "screening"))


def screen_resume_folder(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole screening job: list, extract, score, rank and write the ranking CSV.

    A file that fails becomes an error row ranked with the other zeros; the
    batch never stops. Ranking materialises the records once (shared
    checkpoint folder), so the CSV and the returned rows come from the same
    extraction. Returns rank plus the record without the error message.
    """
    ranked = screening.ranked_records(screen_resumes(spark, data_dir))
    write_ranking(ranked, output_dir or run_dir(spark, "screening"))
    return ranked.select("rank", "file", "name", "email", "match_score", "max_score", "match_pct",
                         *screening.record_list_columns())


def screen_stored_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """The whole screening job over a folder on storage.

    Same steps as :func:`screen_resume_folder`; files in sub-folders and with
    unsupported extensions are skipped.
    """
    listed = files.read_resume_folder(spark, folder)
    ranked = screening.ranked_records(screening.screen_resumes(listed))
    write_ranking(ranked, output_dir)
    return ranked.select("rank", "file", "name", "email", "match_score", "max_score", "match_pct",
                         *screening.record_list_columns())


def publish_resume_texts(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Publish ``resume_texts``: the lines of every resume in a folder on storage, or of the one file at ``path``.

    ``file``, ``readable`` (false for PDFs that are not complete) and ``lines`` (NULL if not readable). Empty
    files and names starting with '.' or '_' are rows like any other.
    """
    texts = files.screened_texts(files.read_stored_resumes(spark, path))
    lines = texts.select("file", F.col("error").isNull().alias("readable"), text_lines(F.col("text")).alias("lines"))
    return storage.publish_and_read(lines, f"{output_dir or run_dir(spark, 'resume_texts')}/resume_texts")
