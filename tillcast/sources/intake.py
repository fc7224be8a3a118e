"""Ingest CSV lines into a typed sales table, quarantining invalid lines with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SALE_COLUMNS
from tillcast.operators.joins import join_lookup
from tillcast.sources import files
from tillcast.sources.csv_lines import ACCEPTED, BAD_HEADER, parse_sales_lines
from tillcast.sources.schemas import schema_ddl
from tillcast.sources.scratch import materialize
from tillcast.sources.stored_tables import read_folders
from tillcast.sources.versions import Version, VersionedFolders

FILE = "file_name"
LINE_COLUMNS = [FILE, "line_no", "line_text"]
PARSED_SCHEMA = (
    f"{schema_ddl('sales_csv_lines')}, status string, {schema_ddl('daily_sales')}"
)
LEDGER_SCHEMA = f"{FILE} string, lines bigint, checksum bigint"


class SalesIngestor:
    """Ingests each delivery atomically, writing every line once and routing it by status.

    Headers are also stored, so a file's lines may arrive out of order across several deliveries.
    Lines that arrive before their header are quarantined until the header is ingested.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.deliveries = VersionedFolders(spark, root, "delivery")

    def take_in(self, lines: DataFrame, tag: str) -> DataFrame:
        """Ingest numbered lines idempotently by ``tag`` and return that tag's accepted records."""
        if not self.deliveries.has(tag):
            with self.deliveries.create(tag) as delivery:
                self._store(lines, delivery)
        matching = [
            delivery for delivery in self.deliveries.complete() if delivery.tag == tag
        ]
        return self._read("lines/table=sales", PARSED_SCHEMA, matching).select(
            SALE_COLUMNS
        )

    def take_in_new_files(self, lines: DataFrame) -> None:
        """Ingest only new files. Raise ``ValueError`` if a previously ingested file has changed."""
        incoming_files = materialize(
            lines.groupBy(FILE).agg(
                F.count("*").alias("lines"),
                F.bit_xor(F.xxhash64(*LINE_COLUMNS)).alias("checksum"),
            )
        )
        if self.deliveries.latest():
            ledger = self._read("files", LEDGER_SCHEMA)
            if (
                changed_file := incoming_files.subtract(ledger)
                .join(ledger, FILE, "semi")
                .first()
            ):
                raise ValueError(
                    f"{changed_file[FILE]} was taken in before, with other content"
                )
            incoming_files = materialize(incoming_files.join(ledger, FILE, "anti"))
            if incoming_files.isEmpty():
                return
            lines = join_lookup(
                lines, incoming_files.select(FILE), [FILE], "semi", stored=True
            )
        with self.deliveries.create() as delivery:
            self._store(lines, delivery)
            incoming_files.write.parquet(f"{delivery.path}/files")

    def sales(self) -> DataFrame:
        return self._read("lines/table=sales", PARSED_SCHEMA).select(
            FILE, "line_no", *SALE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        rejected = self._read("lines/table=rejected", PARSED_SCHEMA)
        pending = self._read("lines/table=waiting", PARSED_SCHEMA)
        missing_header = join_lookup(
            pending, self._headers().select(FILE), [FILE], "anti", stored=True
        )
        return rejected.unionByName(missing_header).select(*LINE_COLUMNS, "status")

    def outcomes(self) -> DataFrame:
        """Return every ingested data line with its status and, if accepted, its parsed values."""
        accepted = self.sales().withColumn("status", F.lit(ACCEPTED))
        lines = accepted.unionByName(self.quarantine(), allowMissingColumns=True)
        return lines.select(FILE, "line_no", "status", *SALE_COLUMNS)

    def _store(self, lines: DataFrame, delivery: Version) -> None:
        lines = lines.select(LINE_COLUMNS)
        new_headers = materialize(
            lines.where("line_no = 1"), f"{delivery.path}/headers"
        )
        headers = self._headers().unionByName(new_headers)
        if self.deliveries.latest():
            pending = self._read("lines/table=waiting", PARSED_SCHEMA).select(
                LINE_COLUMNS
            )
            retry_lines = join_lookup(
                pending, new_headers.select(FILE), [FILE], "semi", stored=True
            )
            lines = lines.unionByName(retry_lines)

        header_flags = headers.select(FILE, F.lit(True).alias("headed"))
        parsed = join_lookup(
            parse_sales_lines(lines, headers),
            header_flags,
            [FILE],
            stored=True,
            base=lines,
        )
        is_accepted = F.col("status") == ACCEPTED
        is_pending = (F.col("status") == BAD_HEADER) & F.col("headed").isNull()
        routed = parsed.withColumns(
            {
                "table": F.when(is_accepted, "sales")
                .when(is_pending, "waiting")
                .otherwise("rejected"),
                "line_text": F.when(~is_accepted, F.col("line_text")),
            }
        )
        routed.drop("headed").write.partitionBy("table").parquet(
            f"{delivery.path}/lines"
        )

    def _headers(self) -> DataFrame:
        return self._read("headers", schema_ddl("sales_csv_lines"))

    def _read(
        self, folder: str, schema: str, deliveries: list[Version] | None = None
    ) -> DataFrame:
        paths = (
            f"{delivery.path}/{folder}"
            for delivery in deliveries or self.deliveries.complete()
        )
        return read_folders(
            self.spark, schema, [p for p in paths if files.exists(self.spark, p)]
        )
