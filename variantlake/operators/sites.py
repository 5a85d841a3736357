"""Partner site settings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from variantlake.functions.maf import REQUIRED_COLUMNS

# Defaults used when a site or one of its settings is missing.
DEFAULT_SETTINGS = {
    "enable_sockets": False,
    "zstd_level": 3,
    "required_columns": ",".join(REQUIRED_COLUMNS),
}


def with_settings(df: DataFrame, sites: DataFrame, *setting_names: str) -> DataFrame:
    """Join the named site settings on `partner_id`, falling back to the defaults."""
    joined = df.join(sites.select("partner_id", *setting_names), "partner_id", "left")
    return joined.withColumns(
        {
            name: coalesce(name, lit(DEFAULT_SETTINGS.get(name)))
            for name in setting_names
        }
    )
