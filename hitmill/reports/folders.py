"""Create report folders, write their files and mark them complete.

The ``_STARTED`` marker records which report a folder was created for, and ``_SUCCESS`` that all
its files were written. Later runs use them to distinguish unrelated, partially written and
complete folders. A claimed folder also has a manifest of its files.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.filesystem import NO_CHECKSUM_CONF, HadoopDirectory
from hitmill.plans.lineage import TempTables
from hitmill.reports.rendering import LINE_ORDER
from hitmill.sinks.named_files import MANIFEST, repartition_by_file, write_named_files

CLIENT_LIST = "part"
STARTED_MARKER = "_STARTED"
FINISHED_MARKER = "_SUCCESS"


class ReportFolder(HadoopDirectory):
    """The output folder of one report."""

    def is_claimed_for(self, purpose: str) -> bool:
        """Return whether a previous run created this folder for the same ``purpose``."""
        return self.exists(STARTED_MARKER) and self.read_text(STARTED_MARKER) == purpose

    def is_finished(self) -> bool:
        """Return whether all files of the report were written."""
        return self.exists(FINISHED_MARKER)

    def require_new(self) -> None:
        """Raise ``FileExistsError`` if the folder already exists."""
        if self.exists():
            raise FileExistsError(f"the output folder {self.path} already exists")

    def require_readable(self) -> None:
        """Raise if the folder is missing or partially written.

        Folders without markers are accepted, because other tools do not write them.
        """
        if not self.exists():
            raise FileNotFoundError(f"there is no report at {self.path}")
        if self.exists(STARTED_MARKER) and not self.is_finished():
            raise ValueError(f"the report at {self.path} is only half written")

    def claim(self, purpose: str) -> None:
        """Create the folder, which must not exist, and record ``purpose`` in its start marker."""
        self.require_new()
        self.create_text(STARTED_MARKER, purpose)
        self.create(MANIFEST)

    def has_manifest(self) -> bool:
        """Return whether the folder has a manifest, meaning it was written by this library."""
        return self.exists(MANIFEST)

    def finish(self) -> None:
        """Write the success marker to mark the report complete."""
        self.create_text(FINISHED_MARKER, "")

    def write_files(self, report: DataFrame) -> int:
        """Write each rendered line to its target ``file`` and return the number of files."""
        return write_named_files(report, self, LINE_ORDER)

    def write_client_list(self, ips: DataFrame) -> None:
        """Write the sorted ``ips`` to ``part``, keeping any previous list as a hidden backup."""
        write_id = uuid.uuid4().hex
        write_ip_list(ips, self.child(f".{CLIENT_LIST}.{write_id}.draft"))
        if self.exists(CLIENT_LIST):
            self.rename(CLIENT_LIST, f".{CLIENT_LIST}.{write_id}.previous")
        self.rename(f".{CLIENT_LIST}.{write_id}.draft", CLIENT_LIST)

    def add_clients(self, ips: DataFrame) -> None:
        """Merge ``ips`` into the list from ``write_client_list``, rewriting only affected files."""
        spark, line = ips.sparkSession, F.col("line")
        list_dir = HadoopDirectory(spark, self.child(CLIENT_LIST))
        existing = spark.read.text(list_dir.path).select("_metadata.file_name", "value")
        existing = existing.toDF("file", "line")
        file_bounds = sorted(existing.groupBy("file").agg(F.min(line)).collect()) or [
            ("part-0.txt", "")
        ]
        file_names, lower_bounds = (F.lit(list(values)) for values in zip(*file_bounds))
        file_index = F.greatest(
            F.size(F.filter(lower_bounds, lambda bound: bound <= line)), F.lit(1)
        )
        new_lines = ips.select(F.concat("ip", F.lit("\t")).alias("line"))
        new_lines = new_lines.select(
            F.element_at(file_names, file_index).alias("file"), line
        )
        affected_files = [
            row.file for row in new_lines.select("file").distinct().collect()
        ]
        with TempTables(spark, "client-list") as temp_tables:
            lines = temp_tables.store(
                existing.filter(F.col("file").isin(affected_files))
                .union(new_lines)
                .distinct()
            )
            write_named_files(lines, list_dir, ["line"])


def write_report(report: DataFrame, path: str, flat: bool = True) -> None:
    """Write rendered lines to a new folder, one text file per value of ``file``.

    With ``flat``, files get exactly these names, which requires a file system supported by Arrow.
    Otherwise Spark's partitioned writer produces ``file=<name>/part-*.txt`` on any file system.
    """
    folder = ReportFolder(report.sparkSession, path)
    if flat:
        folder.claim("rendered report")
        folder.write_files(report)
        folder.finish()
    else:
        folder.require_new()
        ordered = repartition_by_file(report).sortWithinPartitions("file", *LINE_ORDER)
        ordered.select("file", "line").write.partitionBy("file").text(folder.path)


def write_ip_list(ips: DataFrame, path: str) -> None:
    """Write the distinct IPs to a new folder, sorted as strings across part files in name order."""
    ordered = ips.select("ip").distinct().orderBy("ip")
    ordered.select(F.concat("ip", F.lit("\t"))).write.options(**NO_CHECKSUM_CONF).text(
        path
    )
