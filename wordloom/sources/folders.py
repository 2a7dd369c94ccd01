"""Read text files as a corpus.

An input is a folder, a single file, or a glob with ``*``, ``?``, ``[]`` or ``{}``. An existing path
is never treated as a glob. The documents are the matched files and the files directly inside
matched folders, excluding names that start with an underscore or a dot. The document ID is the
exact base name. Files with the same name in different folders are therefore one document, unless a
``name_depth`` above 1 includes parent folders in the ID, as in ``may/log``.

Lines end at LF, CRLF or CR. A byte-order mark is dropped and invalid UTF-8 becomes U+FFFD. Files
are read as plain text regardless of extension, unless ``decompress`` is enabled, in which case an
extension such as ``.gz`` or ``.bz2`` determines the compression codec. If ``decompress`` is
``None``, it defaults to the session's ``spark.wordloom.decompress`` setting.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.scaling.scratch import materialize, measure_table_size
from wordloom.sources import raw_files

DECOMPRESS_SETTING = "spark.wordloom.decompress"
SKIP_PARTIAL_COPIES_SETTING = "spark.wordloom.skipPartialCopies"
# By default, a file stream ignores new files whose modification time is more than a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Extensions that make Spark's text reader decompress a file, and the suffix that makes it skip one.
_COMPRESSED_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "lzo",
    "lzo_deflate",
    "snappy",
    "zst",
    "zstd",
)
_PARTIAL_COPY_SUFFIX = "_COPYING_"
_COMPRESSED_NAME_PATTERN = rf"\.(?i:{'|'.join(_COMPRESSED_EXTENSIONS)})$"
_VISIBLE_FILES_GLOB = "[^_.]*"
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*+(?://[^/]*+)?+"
_PARALLEL_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"

# Recursive lookup disables partition discovery, which would treat a "k=v" subfolder as a partition
# and ignore its sibling files. Every counted file must be read, or the job must fail.
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": _VISIBLE_FILES_GLOB,
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

_log = logging.getLogger(__name__)


class TextFiles:
    """A snapshot of the documents that an input selects, taken at construction time.

    Spark lists the input once, on the executors if it has many folders, and the scan, ``files``
    and ``n_docs`` all share that listing. Files that arrive later are neither read nor counted,
    and a file matched by several parts of a glob is read and counted once.

    Spark's listing excludes names ending in ``._COPYING_``, so those are listed separately. Set
    ``spark.wordloom.skipPartialCopies`` to skip them as incomplete uploads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        decompress: bool | None = None,
        name_depth: int = 1,
    ):
        if name_depth < 1:
            raise ValueError(f"name_depth must be at least 1, got {name_depth}")
        self.decompress = should_decompress(spark, decompress)
        self.name_depth = name_depth
        selector = _InputSelector(spark, path)
        scan = selector.scan()
        listing = filesystem.input_files(scan).select(
            _decode_uri(F.col("uri")).alias("path"),
            selector.holds(F.col("uri")).alias("selected"),
            F.col("uri").rlike(_misread_name_pattern(self.decompress)).alias("misread"),
        )
        n_listed, n_selected, n_misread = listing.selectExpr(
            "count(*)", "count_if(selected)", "count_if(selected AND misread)"
        ).first()
        partial_copies, n_partial_copies = selector.partial_copies()
        self.n_docs = n_selected + n_partial_copies
        if not self.n_docs and not list_selected_folders(spark, path):
            raise selector.nothing_found()

        # Filter only if needed: it prunes files before they are opened, but also runs on every row.
        can_skip_filter = n_listed == n_selected - n_misread
        self._scan = (
            scan
            if can_skip_filter
            else scan.where(selector.is_scanned(self.decompress))
        )
        self._paths = listing.where("selected").select("path").union(partial_copies)
        misread_paths = listing.where("selected AND misread").select("path")
        self._raw = (
            misread_paths.union(partial_copies)
            if n_misread + n_partial_copies
            else None
        )
        if n_misread and (
            n_compressed := raw_files.describe_files(misread_paths)
            .where("is_packed")
            .count()
        ):
            _log.warning(
                "%d compressed files in %s are read as plain text", n_compressed, path
            )

    def files(self) -> DataFrame:
        """Return ``(doc_id, path)`` for each of the ``n_docs`` documents, including empty ones."""
        doc_id = F.substring_index(_strip_path_root("path"), "/", -self.name_depth)
        return self._paths.select(doc_id.alias("doc_id"), "path")

    def lines(self) -> DataFrame:
        """Return ``(doc_id, text)`` for each line. Large splittable files are read in parallel.

        Empty files produce no rows. The job fails if a file is missing or cannot be decompressed.
        """
        return self._lines().select("doc_id", "text")

    def ordered_lines(self) -> DataFrame:
        """Return ``lines`` with a ``place`` sort key that gives the line order within each file."""
        sort_key = F.struct("start", F.monotonically_increasing_id().alias("number"))
        return self._lines().select("doc_id", sort_key.alias("place"), "text")

    def _lines(self) -> DataFrame:
        block_start = F.col("_metadata.file_block_start").alias("start")
        scanned_lines = self._scan.select(*_line_columns(self.name_depth), block_start)
        if self._raw is None:
            return scanned_lines
        return scanned_lines.union(raw_files.read_lines(self._raw, self.name_depth))


def read_corpus(
    spark: SparkSession, path: str, decompress: bool | None = None, name_depth: int = 1
) -> DataFrame:
    """Read ``(doc_id, text)`` for each line of every document in a single scan.

    Use ``TextFiles`` if the document count is also needed.
    """
    return TextFiles(spark, path, decompress, name_depth).lines()


def count_documents(spark: SparkSession, path: str) -> int:
    """Count the files that an input selects, including empty ones, without opening them."""
    return TextFiles(spark, path, decompress=True).n_docs


def read_corpus_stream(
    spark: SparkSession, folder: str, decompress: bool | None = None
) -> DataFrame:
    """Return a stream of ``(doc_id, text, raw_path)`` for the files that arrive in a folder.

    Spark's built-in file source emits each new file's lines once. A file that produces no lines,
    or that Spark would misread, is instead emitted as one row with null text, which may be
    repeated in later micro-batches. If such a file has content, read it from its ``raw_path``
    with ``raw_files.read_lines``.
    """
    decompress = should_decompress(spark, decompress)
    selector = _InputSelector(spark, folder)
    if not filesystem.is_folder(spark, folder):
        raise FileNotFoundError(f"{folder} is not a folder")
    scan = spark.readStream.options(**_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS).text(
        selector.pattern
    )
    lines = scan.where(selector.is_scanned(decompress)).select(*_line_columns())
    qualified_path = filesystem.qualify_path(spark, folder)
    unscanned_files = raw_files.read_unscanned_files_stream(
        spark,
        qualified_path,
        _misread_name_pattern(decompress),
        _COMPRESSED_NAME_PATTERN,
    )
    return lines.unionByName(unscanned_files, allowMissingColumns=True)


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ``value`` of each line in a job's output folder, with Spark's ``_metadata``."""
    selector = _InputSelector(spark, folder)
    return selector.scan().where(selector.holds(F.col("_metadata.file_path")))


def should_decompress(spark: SparkSession, decompress: bool | None) -> bool:
    """Return ``decompress``, falling back to the session setting if it is ``None``."""
    return (
        _is_setting_enabled(spark, DECOMPRESS_SETTING)
        if decompress is None
        else decompress
    )


def list_selected_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that an input path or glob matches."""
    if filesystem.exists(spark, path):
        return (
            [filesystem.qualify_path(spark, path)]
            if filesystem.is_folder(spark, path)
            else []
        )
    return filesystem.list_matching_folders(spark, path, _VISIBLE_FILES_GLOB)


def require_no_path_overlap(spark: SparkSession, path: str, *output_paths: str) -> None:
    """Raise if the output folders overlap each other or any path that the input could match."""
    filesystem.require_disjoint_paths(spark, path, *output_paths)
    for output_path in () if filesystem.exists(spark, path) else output_paths:
        if filesystem.may_overlap(spark, path, output_path):
            raise ValueError(f"{output_path} must lie outside {path}")


class _InputSelector:
    """Resolves an input to a glob ``pattern`` and a filter on the files Spark lists under it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._exists = filesystem.exists(spark, path)
        qualified_path = filesystem.qualify_path(spark, path)
        self.pattern = (
            filesystem.escape_glob(qualified_path) if self._exists else qualified_path
        )

    def scan(self) -> DataFrame:
        """Read all non-hidden files that match the pattern or are nested under a match."""
        try:
            return self._spark.read.options(**_READ_OPTIONS).text(self.pattern)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise self.nothing_found() from None
            raise

    def nothing_found(self) -> FileNotFoundError:
        return FileNotFoundError(
            f"{self._path} selects no file or folder that is not hidden"
        )

    def holds(self, uri: Column) -> Column:
        """Return a predicate for files that match or are directly in a non-hidden matched folder."""
        alternatives = []
        for segments in filesystem.glob_to_segment_regexes(self._spark, self.pattern):
            if self._exists:
                return uri.rlike(
                    f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]++)?{_path_depth_pattern(len(segments))}"
                )
            # With the depth fixed, no wildcard can match a slash.
            parent = "".join(f"/(?:{segment})" for segment in segments[:-1])
            alternatives.append(
                f"(?={_path_depth_pattern(len(segments))}){parent}/(?:{segments[-1]})"
            )
            alternatives.append(
                f"(?={_path_depth_pattern(len(segments) + 1)}){parent}/(?![_.])(?:{segments[-1]})/.+"
            )
        return _decode_uri(uri).rlike(
            rf"(?s){_SCHEME_AND_HOST_PATTERN}(?:{'|'.join(alternatives)})\z"
        )

    def is_scanned(self, decompress: bool) -> Column:
        """Return a predicate for ``scan`` rows from selected files that Spark reads correctly."""
        is_misread = F.col("_metadata.file_name").rlike(
            _misread_name_pattern(decompress)
        )
        return self.holds(F.col("_metadata.file_path")) & ~is_misread

    def partial_copies(self) -> tuple[DataFrame, int]:
        """Return the ``path`` of each ``._COPYING_`` file Spark's listing omits, and the count."""
        spark = self._spark
        name_glob = f"{_VISIBLE_FILES_GLOB}.{_PARTIAL_COPY_SUFFIX}"
        paths = []
        folders = []
        if not _is_setting_enabled(spark, SKIP_PARTIAL_COPIES_SETTING):
            paths = filesystem.list_matching_files(spark, self.pattern, name_glob)
            folders = list_selected_folders(spark, self._path)
        list_in_parallel = len(folders) > int(spark.conf.get(_PARALLEL_LISTING_SETTING))
        if list_in_parallel and raw_files.can_open(folders[0]):
            child_files = raw_files.find_files(
                _create_paths_df(spark, folders), f".{_PARTIAL_COPY_SUFFIX}"
            )
            paths_df = materialize(
                child_files.union(_create_paths_df(spark, paths)).distinct()
            )
            return paths_df, measure_table_size(paths_df).rows
        for folder in folders:
            paths += filesystem.list_matching_files(
                spark, f"{filesystem.escape_glob(folder)}/*", name_glob
            )
        return _create_paths_df(spark, sorted(set(paths))), len(set(paths))


def _is_setting_enabled(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, "false").lower() == "true"


def _misread_name_pattern(decompress: bool) -> str:
    """Return a regex for file names that Spark's text reader would skip or wrongly decompress."""
    return rf"\.{_PARTIAL_COPY_SUFFIX}$" + (
        "" if decompress else f"|{_COMPRESSED_NAME_PATTERN}"
    )


def _path_depth_pattern(n_segments: int) -> str:
    return rf"(?:/[^/]++){{{n_segments}}}\z"


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a path. Spark reports paths in URI form, where "+" is literal."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def _strip_path_root(path: str) -> Column:
    return F.regexp_replace(path, f"{_SCHEME_AND_HOST_PATTERN}/", "")


def _line_columns(name_depth: int = 1) -> tuple[Column, Column]:
    encoded_name = F.col("_metadata.file_name")
    if name_depth > 1:
        encoded_name = F.substring_index(
            _strip_path_root("_metadata.file_path"), "/", -name_depth
        )
    return _decode_uri(encoded_name).alias("doc_id"), F.make_valid_utf8("value").alias(
        "text"
    )


def _create_paths_df(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.sql("SELECT '' AS path LIMIT 0")
    return spark.createDataFrame(pa.table({"path": paths}))
