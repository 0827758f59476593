"""From a landing folder to published views: ``python -m wicketlake LANDING_FOLDER WAREHOUSE_FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wicketlake.sources.landing import read_landing_folder
from wicketlake.sources.refresh import LastingWarehouse
from wicketlake.sources.tables import work_root


def main(arguments: Sequence[str] | None = None) -> None:
    """Refresh the lasting tables with the match files that lie in the landing folder now."""
    parser = argparse.ArgumentParser(prog="wicketlake", description=main.__doc__)
    parser.add_argument("landing", help="folder of <match id>.json files")
    parser.add_argument("root", help="folder that keeps the raw store, the tables and the views between runs")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("wicketlake").getOrCreate()
    work_root(spark)
    lasting = LastingWarehouse(spark, chosen.root)
    counts = lasting.refresh(read_landing_folder(spark, chosen.landing))
    lasting.audits().orderBy("version").show(truncate=False)
    counts.show(truncate=False)


if __name__ == "__main__":
    main()
