"""Command-line interface: ``python -m tablewright JOB --option value``.

Each public ``plans`` or ``streaming`` function listed below is exposed as a job, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablewright.plans import (
    age_features,
    age_prediction,
    age_tuning,
    company,
    crop_features,
    crop_prediction,
    employees,
    fares,
    imports,
    model_choice,
    passenger_profile,
    passengers,
    products,
    readings,
    scan_labelling,
    scan_structure,
    texts,
)
from tablewright.runtime import build_session
from tablewright.sources import catalog
from tablewright.streaming.ages import score_arriving_specimens
from tablewright.streaming.passengers import (
    clean_arriving_passengers,
    summarize_arriving_passengers,
)

Job = Callable[..., DataFrame]

FILE_JOBS: tuple[Job, ...] = (
    texts.most_frequent_words,
    passengers.clean_passenger_file,
    passengers.scan_passenger_table,
    catalog.csv_to_table,
    catalog.table_to_csv,
    imports.load_unknown_csv,
    imports.stack_matrix_files,
    employees.employee_table,
    employees.top_earners,
    employees.highest_salaries,
    age_prediction.predict_age_by_neighbors,
    age_prediction.predict_age_by_svr,
    age_prediction.search_age_svr,
    age_prediction.search_age_network,
    age_tuning.sweep_age_neighbors,
    crop_prediction.classify_crops_by_tree,
    crop_prediction.classify_crops_by_boosting,
    crop_prediction.sweep_crop_trees,
    crop_prediction.search_crop_boosting,
    model_choice.predict_age_by_best_model,
    model_choice.classify_crops_by_best_model,
    scan_labelling.load_scan_matrix,
    scan_labelling.label_scans_by_density,
    scan_labelling.label_embedded_scans,
    scan_labelling.sweep_scan_clusters,
    scan_labelling.compare_scan_clusterers,
    clean_arriving_passengers,
    summarize_arriving_passengers,
    score_arriving_specimens,
)
REPORTS: tuple[Job, ...] = (
    texts.word_counts,
    products.brand_average_price,
    passengers.young_survivors_by_age,
    passengers.class_average_age,
    passengers.class_passenger_counts,
    passengers.young_classes,
    passengers.second_class_except_adults,
    passengers.survivor_pairs,
    passengers.distinct_value_counts,
    passengers.name_labels,
    company.company_create_insert,
    company.company_passenger_left_join,
    company.company_passenger_inner_join,
    company.staff_by_ticket_class,
    fares.fare_csv_to_table,
    fares.high_fare_tickets,
    passenger_profile.passenger_complete_cases,
    passenger_profile.age_box_stats,
    passenger_profile.age_mean_bootstrap,
    passenger_profile.fare_auto_histogram,
    passenger_profile.fare_density_curve,
    passenger_profile.age_fare_joint_counts,
    passenger_profile.class_port_age_pivot,
    readings.histogram_with_normal,
    readings.series_quantiles,
    readings.approx_series_quantiles,
    readings.qq_table,
    readings.column_math,
    age_features.age_feature_table,
    age_features.gender_one_hot_fit,
    age_features.unit_length_specimens,
    age_features.age_holdout_split,
    age_tuning.knn_cross_validated_grid,
    age_tuning.knn_scaler_comparison,
    crop_features.standard_scaled_crops,
    crop_features.minmax_scaled_crops,
    crop_features.robust_scaled_crops,
    crop_features.crop_stratified_split,
    crop_features.paired_row_distances,
    crop_features.labelled_scatter_sample,
    crop_features.baseline_class_report,
    crop_features.class_silhouette,
    crop_features.approx_class_silhouette,
    crop_features.approx_neighbor_graph,
    crop_features.crop_tsne_layout,
    scan_structure.nearest_scans,
    scan_structure.close_scan_pairs,
    scan_structure.scan_reachability,
    scan_structure.scan_density_radii,
    scan_structure.scan_layout,
    scan_structure.kmeans_of_raw_scans,
    scan_structure.hdbscan_of_raw_scans,
    scan_structure.single_linkage_of_scans,
)


def index_by_command(*jobs: Job) -> dict[str, Job]:
    """Return a mapping from CLI command name to job."""
    return {job.__name__.replace("_", "-"): job for job in jobs}


JOBS = index_by_command(*FILE_JOBS, *REPORTS)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Non-string options, such as numbers and grids, are parsed as JSON."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if parameter.annotation.startswith("str") else json.loads,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )
        subparser.add_argument(
            "--result",
            help="write the returned table here as Parquet instead of showing its start",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
