"""The segmenting job: raw export in, segmented hand-off out.

Datasets are addressed by a domain and a dataset name, stored at
``<base>/<domain>/<dataset>`` on both the raw and the processed side.  Each
registered dataset has a processor, a ``DataFrame -> DataFrame`` function; the
voucher processor is the batch cleaning followed by both segment labels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voucherlens.functions.bands import BATCH_BANDS, BandScheme
from voucherlens.operators.cleaning import clean_assignments
from voucherlens.operators.segments import segment_assignments
from voucherlens.schemas import SEGMENTED_SCHEMA
from voucherlens.sources.commits import latest_attempt_path
from voucherlens.sources.csv import read_csv, write_csv_version
from voucherlens.sources.parquet import read_merged


def process_vouchers(raw: DataFrame, bands: BandScheme = BATCH_BANDS, known: DataFrame | None = None) -> DataFrame:
    """Clean raw voucher assignments, without rows already ``known``, and add both segment labels."""
    return segment_assignments(clean_assignments(raw, known), bands)


#: Registered datasets per domain and the processor each one runs.
DATASETS: dict[str, dict[str, Callable[..., DataFrame]]] = {
    "customer": {"voucher": process_vouchers},
}


def processor_for(domain: str, dataset: str) -> Callable[..., DataFrame]:
    """The processor of a registered dataset; unknown names are an error."""
    datasets = DATASETS.get(domain.lower())
    if datasets is None:
        raise ValueError(f"unknown domain {domain!r}; known: {sorted(DATASETS)}")
    proc = datasets.get(dataset.lower())
    if proc is None:
        raise ValueError(f"unknown dataset {dataset!r} in domain {domain!r}; known: {sorted(datasets)}")
    return proc


def dataset_path(base: str, domain: str, dataset: str) -> str:
    return f"{base.rstrip('/')}/{domain.lower()}/{dataset.lower()}"


def run_segment_history_job(spark: SparkSession, domain: str, dataset: str, raw_path: str,
                            output_base: str, bands: BandScheme = BATCH_BANDS,
                            single_file: bool = False) -> str:
    """Read every raw file at ``raw_path`` (schemas merged), process and write CSV.

    The output becomes the current hand-off of ``<output_base>/<domain>/<dataset>``,
    replacing an earlier run's for every reader (written once, resolved through
    the folder's commit log); a rerun over the same input writes the same
    rows.  Returns the folder holding this run's CSV files.
    """
    process = processor_for(domain, dataset)
    out = dataset_path(output_base, domain, dataset)
    return write_csv_version(process(read_merged(spark, raw_path), bands), out,
                             single_file=single_file)


def run_from_bases(spark: SparkSession, domain: str, dataset: str, raw_base: str,
                   processed_base: str, bands: BandScheme = BATCH_BANDS) -> str:
    """Run the job with both sides laid out as ``<base>/<domain>/<dataset>``."""
    return run_segment_history_job(spark, domain, dataset,
                                   dataset_path(raw_base, domain, dataset), processed_base, bands)


def current_handoff(spark: SparkSession, path: str) -> str:
    """The folder of CSV files a hand-off path stands for.

    A dataset folder written by :func:`run_segment_history_job` resolves to
    its current run; any other folder is taken as it is.
    """
    try:
        return latest_attempt_path(spark, path)
    except FileNotFoundError:
        return path


def load_segmented_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a segmented hand-off into typed columns, by position."""
    return read_csv(spark, current_handoff(spark, path), SEGMENTED_SCHEMA)
