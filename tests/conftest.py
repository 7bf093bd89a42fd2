from tests.support.fixtures import (
    as_if_large,
    messy,
    messy_dir,
    spark,
    tables_at,
    target_dir,
)

__all__ = ["as_if_large", "messy", "messy_dir", "spark", "tables_at", "target_dir"]
