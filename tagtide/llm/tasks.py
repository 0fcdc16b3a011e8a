"""Helpers for running vectorized Python over a text column with bounded memory per task."""

import io
import string
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, translate

import tagtide
from tagtide import files
from tagtide.llm.arrays import Texts, slice_by_size
from tagtide.workspace import make_scratch_path

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_BYTES_PER_ROW = 64
_PACKAGE_ARCHIVE = f"tagtide-{tagtide.__version__}.zip"


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes`` bytes of text, to bound the size of intermediate arrays."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, target_bytes
    )


def apply_text_kernel(
    docs: DataFrame,
    output_col: str,
    kernel: Callable[[Texts], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``output_col`` by applying ``kernel`` to ``text``. Only ``text`` leaves the JVM, and there is no shuffle."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Workers are reused, and Arrow's memory pool retains memory freed by earlier batches and stages.
            pa.default_memory_pool().release_unused()
            for row_slice in slices(texts, slice_bytes):
                yield kernel(Texts.of(texts[row_slice]))

    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        output_col, arrow_udf(apply_kernel, result_type)(text_or_empty())
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size, unless it is already configured.

    A task holds several off-heap copies of each batch, in the JVM and in its Python worker. Texts are processed in
    slices anyway, so Spark's much larger default uses more memory for no benefit.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per application, so executors can import it even if it is not installed.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(tagtide.__file__).parent
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{make_scratch_path(spark, 'code')}/{_PACKAGE_ARCHIVE}"
    sc.addPyFile(files.write_bytes(spark, path, buffer.getvalue()))
