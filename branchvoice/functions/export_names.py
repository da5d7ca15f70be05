"""Parse and build the file names of raw exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.dates import RUN_ID_PATTERN
from branchvoice.functions.values import case_when

# Order matters: a file name that contains both dataset names resolves to the first entry.
DATASETS = {"branches": schemas.BRANCH_FIELDS, "reviews": schemas.REVIEW_FIELDS}
EXPORT_NAME_PATTERN = (
    rf"\A(final|progress)_bank_(?:branches|reviews)_({RUN_ID_PATTERN})\.csv\z"
)


def infer_dataset(file_name: Column) -> Column:
    """Infer the dataset from a CSV file name. Returns null for unrelated files."""
    matched_dataset = case_when(
        (F.lower(file_name).contains(dataset), dataset) for dataset in DATASETS
    )
    return F.when(file_name.endswith(".csv"), matched_dataset)


def parse_file_name(file_name: Column) -> dict[str, Column]:
    """Extract ``status`` and ``run_id`` from an export file name. Both are null if the name is non-standard."""
    status, run_id = (
        F.nullif(F.regexp_extract(file_name, EXPORT_NAME_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return {"status": status, "run_id": run_id}


def build_final_file_name(dataset: str, run_id: str) -> str:
    """Return the name of the file that a completed run writes for ``dataset``."""
    return f"final_bank_{dataset}_{run_id}.csv"
