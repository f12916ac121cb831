"""DuckDB SQL equivalents of the `workflow` stages that do not involve clustering."""

from riskframe.plans.shared_sql import CLEANED_CTES, features

CLEAN_TRANSACTIONS = f"WITH {CLEANED_CTES} SELECT * FROM cleaned"

ENGINEER_FEATURES = (
    f"WITH {CLEANED_CTES}, {features('cleaned', 'cleaned')} SELECT * FROM features"
)
