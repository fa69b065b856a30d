"""Imports of files from outside into the stored tables that all jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.sources import feeds, raw_text
from urbanflow.sources.store import load, table_path


def import_raw_feeds(spark: SparkSession, raw_dir: str, data_dir: str, tables=tuple(raw_text.RAW_FILES)) -> DataFrame:
    """Import the operators' raw text files and return the typed card taps.

    ``raw_dir`` holds one file or folder per stored table, named as the table.
    Afterwards ``data_dir`` is a data folder for all jobs, once the timetable
    sections are beside the tables, which no operator delivers as a file.
    Lines that don't parse go to ``<table>_quarantine`` with the reason. An
    import of the same files replaces an earlier one.
    """
    for table in tables:
        encoding, numbered, parse = raw_text.RAW_FILES[table]
        judged = parse(raw_text.read_lines(spark, f"{raw_dir}/{table}", encoding, numbered))
        sound = judged.where("problem is null").drop("line", "problem")
        sound.write.mode("overwrite").parquet(table_path(data_dir, table))
        rejected = judged.where("problem is not null").select("line", "problem")
        rejected.write.mode("overwrite").parquet(table_path(data_dir, f"{table}_quarantine"))
    return feeds.read_card_taps(load(spark, data_dir, "card_taps"))
