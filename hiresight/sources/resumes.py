"""Resume files: listing a drop folder, decoding text files, extracting PDF text.

A *file table* has one row per file: ``path``, ``modified_at``, ``length`` and
``content`` (bytes). It can come from a landed listing table or straight from
storage (:func:`read_resume_folder`).

Text files are decoded JVM-side. Only the bytes of PDFs cross to Python
workers, in Arrow batches, where a per-file extractor turns them into page
texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.sources.pdf_text import pdf_page_texts

DROP_FOLDER = "/landing/resumes/"
TEXT_EXTENSIONS = ("txt", "md")
PDF_EXTENSION = "pdf"

# U+FFFF is a Unicode noncharacter, used here only as an internal marker that
# keeps genuine U+FFFD characters apart from the replacements of invalid bytes.
_MARK = "\uffff"
_REPLACEMENT = "\ufffd"

_PDF_TEXT = pa.struct([("readable", pa.bool_()), ("text", pa.string()), ("error", pa.string())])


def file_extension(name: Column) -> Column:
    """Lower-cased extension of a base name: the part after its last '.',
    ignoring leading dots of the name; NULL when there is none."""
    stripped = F.regexp_replace(name, r"^\.+", "")
    return F.when(stripped.contains("."), F.lower(F.substring_index(stripped, ".", -1)))


def list_resume_files(files: DataFrame, folder: str = DROP_FOLDER,
                      extensions: tuple[str, ...] = TEXT_EXTENSIONS + (PDF_EXTENSION,)) -> DataFrame:
    """Files directly inside ``folder`` (not in sub-folders) with a supported
    extension in any letter case. Hidden-looking and empty files are kept.

    Adds ``file`` (the base name) and ``ext`` (lower-cased extension).
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    base = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (files
            .filter(F.col("path").startswith(prefix))
            .withColumn("file", base)
            .filter((F.length("file") > 0) & ~F.col("file").contains("/"))
            .withColumn("ext", file_extension(F.col("file")))
            .filter(F.col("ext").isin(*extensions)))


def scan_resume_files(files: DataFrame, folder: str = DROP_FOLDER) -> DataFrame:
    """The listing of supported resume files in ``folder``: file, path, length."""
    return list_resume_files(files, folder).select("file", "path", "length")


def storage_place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the place there. Names are plain, as Spark takes them, not URI-escaped."""
    return fs.FileSystem.from_uri(path if path.startswith("/") else quote(path, safe="/:@"))


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, place = storage_place(path)
            found = system.get_file_info(place)
            if found.type == fs.FileType.Directory:
                inside = system.get_file_info(fs.FileSelector(place))
                files = [(f"{path.rstrip('/')}/{f.base_name}", f) for f in inside if f.is_file]
            elif found.is_file:
                files = [(path, found)]
            else:
                raise FileNotFoundError(path)
            for part in (files[i:i + 10_000] for i in range(0, len(files), 10_000)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([name for name, _ in part], pa.string()),
                    pa.array([f.mtime for _, f in part], pa.timestamp("us", "UTC")),
                    pa.array([f.size for _, f in part], pa.int64())], ["path", "modified_at", "length"])


def list_stored_files(spark: SparkSession, path: str) -> DataFrame:
    """The files directly in a folder on storage, or the one file at ``path``: path, modified_at, length.

    A task lists them, so no name passes through the driver. Empty files and names starting with '_' or
    '.', which Spark's own file sources skip, are listed too. A missing path fails the job.
    """
    return spark.createDataFrame([(path,)], "path string").mapInArrow(
        _list_folders, "path string, modified_at timestamp, length bigint")


def _read_contents(paths: pa.Array) -> pa.Array:
    def content(path: str) -> bytes:
        system, place = storage_place(path)
        with system.open_input_stream(place) as file:
            return file.read()
    return pa.array(map(content, paths.to_pylist()), pa.binary())


def read_contents(files: DataFrame) -> DataFrame:
    """``files`` with ``content``, the bytes of the file at each ``path``, read by the tasks."""
    return spread_files(files).withColumn("content", F.arrow_udf(_read_contents, "binary")("path"))


def read_resume_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The supported resume files directly in a folder on storage, with their bytes."""
    return read_contents(list_resume_files(list_stored_files(spark, folder), folder))


def read_stored_resumes(spark: SparkSession, path: str) -> DataFrame:
    """The supported files directly in a folder on storage, or the one file at ``path`` whatever its extension.

    Has ``file`` (base name), ``ext`` and ``content``. A single file without a known extension counts as text.
    """
    name = F.substring_index("path", "/", -1)
    known = file_extension(name).isin(PDF_EXTENSION, *TEXT_EXTENSIONS)
    is_pdf = F.lower(name).endswith(f".{PDF_EXTENSION}")
    listed = list_stored_files(spark, path).where(known | (F.col("path") == path))
    return read_contents(listed).select(name.alias("file"), F.when(is_pdf, PDF_EXTENSION).otherwise(TEXT_EXTENSIONS[0]).alias("ext"), "content")


def decode_utf8(content: Column) -> Column:
    """Bytes -> text as UTF-8, dropping every ill-formed byte sequence, then
    turning CR LF and lone CR into LF. A byte-order mark is kept.

    ``make_valid_utf8`` substitutes U+FFFD for each ill-formed subsequence;
    genuine U+FFFD characters are shielded by a marker beforehand, so only the
    substitutions are removed. (A genuine U+FFFF in the input would come out as
    U+FFFD.)
    """
    raw = content.cast("string")
    shielded = F.replace(raw, F.lit(_REPLACEMENT), F.lit(_MARK))
    valid = F.replace(F.replace(F.make_valid_utf8(shielded), F.lit(_REPLACEMENT), F.lit("")),
                      F.lit(_MARK), F.lit(_REPLACEMENT))
    return F.regexp_replace(valid, r"\r\n?", "\n")


def decode_resume_text(listed: DataFrame) -> DataFrame:
    """Text of every listed txt / md file: ``file, text``."""
    return (listed.filter(F.col("ext").isin(*TEXT_EXTENSIONS))
            .select("file", decode_utf8(F.col("content")).alias("text")))


PageExtractor = Callable[[bytes], list[str]]


def pdf_layer(content: Column, extract_pages: PageExtractor = pdf_page_texts) -> Column:
    """``readable``, ``text`` and ``error`` of each PDF's bytes; NULL bytes are no PDF and give NULLs."""
    def layer(data: bytes | None) -> dict | None:
        if data is None:
            return None
        try:
            return {"readable": True, "text": "".join(p + "\n" for p in extract_pages(data) if p)}
        except Exception as exc:  # any failure makes the file an error row
            return {"readable": False, "error": f"{type(exc).__name__}: {exc}"}

    def layers(contents: pa.Array) -> pa.Array:
        return pa.array((layer(x.as_py()) for x in contents), _PDF_TEXT)
    # Marked as non-deterministic, or a filter on the result would be pushed down and read every file twice.
    return F.arrow_udf(layers, "readable boolean, text string, error string").asNondeterministic()(content)


def _pdf_bytes() -> Column:
    return F.when(F.col("ext") == PDF_EXTENSION, F.coalesce("content", F.lit(b"")))


def extract_pdf_text(listed: DataFrame, extract_pages: PageExtractor = pdf_page_texts) -> DataFrame:
    """Text layer of every listed PDF: ``file, readable, text, error``.

    ``text`` is each page with text followed by LF; unreadable files (empty,
    truncated, no cross-reference) give ``readable = false``, NULL text and a
    message. ``extract_pages`` maps a file's bytes to its page texts.
    """
    return (listed.filter(F.col("ext") == PDF_EXTENSION)
            .select("file", pdf_layer(_pdf_bytes(), extract_pages).alias("pdf")).select("file", "pdf.*"))


def spread_files(listed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread file rows over ``partitions`` tasks (default: the session's shuffle partitions).

    Screening is CPU-bound per file, and a landed listing stored in few row
    groups would otherwise leave most cores idle. Streams keep their own splits.
    """
    if listed.isStreaming:
        return listed
    return listed.repartition(partitions or int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def screened_texts(listed: DataFrame, extract_pages: PageExtractor = pdf_page_texts) -> DataFrame:
    """Screened text of every listed file: ``file, text, error``.

    Text files always have text; a PDF has its text layer, or NULL text and an
    error message when it cannot be read. Files are read where they are scanned;
    pass ``spread_files(listed)`` for a listing stored in too few splits.
    """
    read = listed.select("file", "ext", "content", pdf_layer(_pdf_bytes(), extract_pages).alias("pdf"))
    is_pdf = F.col("ext") == PDF_EXTENSION
    return read.select("file", F.when(is_pdf, F.col("pdf.text")).otherwise(decode_utf8(F.col("content"))).alias("text"),
                       F.col("pdf.error").alias("error"))
