"""Score a raw dataset with a pipeline whose final stage is a redshift model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel

from redloom.catalog import METADATA_COLUMNS, Catalog
from redloom.estimators.chain import split_chain
from redloom.estimators.settings import ID_COLUMNS
from redloom.functions.expressions import quoted
from redloom.jobs.estimate import EstimationResult, estimate_catalog
from redloom.operators.preprocess import ROW_KEY
from redloom.schemas import spellings
from redloom.session import interim_tables
from redloom.sources import sink


def estimate_with_pipeline(
    catalog: Catalog,
    pipeline: PipelineModel,
    output_folder: str,
    keep_columns: Sequence[str] = ID_COLUMNS,
    output_format: str | None = None,
) -> EstimationResult:
    """Preprocess the catalog and write one ensemble per input file, as ``estimate_catalog`` does.

    The preprocessing stages run once, and only the row key, the model's input columns and ``keep_columns`` are
    materialized. A file whose rows are all filtered out gets an empty ensemble. An interrupted job resumes with
    the files whose ensembles are missing or whose preprocessed rows have changed, so it also detects changes to
    any stage or to the dust map.
    """
    preprocessing, model = split_chain(pipeline)
    sink.check_output_not_input_folder(catalog, output_folder)
    catalog.require_same_columns()
    prepared_df = preprocessing.transform(catalog.rows.drop(*METADATA_COLUMNS))
    required_columns = dict.fromkeys(
        spellings(
            prepared_df.schema, [*ROW_KEY, *model.settings.input_columns, *keep_columns]
        )
    )
    with interim_tables(prepared_df.sparkSession) as materialize:
        prepared_catalog = Catalog.from_table(
            materialize(prepared_df.select(*map(quoted, required_columns)), "prepared"),
            catalog.files,
        )
        prepared_catalog = replace(prepared_catalog, file_format=catalog.file_format)
        return estimate_catalog(
            prepared_catalog, model, output_folder, keep_columns, output_format
        )
