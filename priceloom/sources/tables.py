"""Read input tables and enforce their declared schemas."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from priceloom.sources.schemas import SCHEMAS, get_schema_ddl
from priceloom.storage.folders import Folder


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column."""


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select, rename and cast the columns of ``df`` to match the declared schema of ``table_name``.

    Column matching ignores case and underscores, so ``userId`` and ``userid`` both
    map to ``user_id``.
    """

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    source_columns = {normalize_name(name): name for name in df.columns}
    missing_columns = [
        field.name
        for field in SCHEMAS[table_name]
        if normalize_name(field.name) not in source_columns
    ]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks the columns {missing_columns}; it has {df.columns}"
        )

    def resolve_column(name: str) -> str:
        return name if name in df.columns else source_columns[normalize_name(name)]

    return df.selectExpr(
        *(
            f"CAST(`{resolve_column(f.name)}` AS {f.type}) AS {f.name}"
            for f in SCHEMAS[table_name]
        )
    )


class Tables:
    """Input tables keyed by name. Each is lazily loaded and validated on first access."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> "Tables":
        """Read tables from ``<base_dir>/<name>.parquet``, which may be a file or a directory."""
        return cls(lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet"))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "Tables":
        """Read tables registered in the session catalog as ``<database>.<name>``."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Tables":
        """Wrap existing DataFrames, keyed by table name."""
        return cls(dataframes.__getitem__)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new instance with the named tables replaced by the given DataFrames."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def check(self, *names: str) -> None:
        """Validate the named tables eagerly, failing fast with :class:`SchemaError` if a column is missing."""
        for name in names:
            if name not in self._opened:
                self._opened[name] = conform_to_schema(self._load(name), name)

    def __getitem__(self, name: str) -> DataFrame:
        self.check(name)
        return self._opened[name]


def _infer_source_schema(
    spark: SparkSession, path: str, table_name: str
) -> StructType | str:
    """Infer the schema from the files at ``path``, falling back to the declared schema if there are none yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return get_schema_ddl(table_name)


def read_stream(
    spark: SparkSession,
    base_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files at ``<base_dir>/<table_name>.parquet`` as a streaming DataFrame."""
    location = Folder(spark, base_dir) / f"{table_name}.parquet"
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob, so pass a single file as a glob.
    path = (
        f"{base_dir}/{{{table_name}.parquet}}" if location.is_file() else location.path
    )
    return conform_to_schema(
        reader.schema(_infer_source_schema(spark, location.path, table_name)).parquet(
            path
        ),
        table_name,
    )
