"""End-to-end study pipeline, from survey files to a saved model and three result tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation

from natalink.models.fitted import Learner
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.dedupe import log_dedup_counts
from natalink.operators.metrics import check_threshold_metric
from natalink.operators.preparation import Preparation
from natalink.operators.sampling import SEED, TEST_SHARE
from natalink.plans.evaluation import evaluation_table, feature_importance, top_features
from natalink.plans.linkage import check_required_files, link_survey
from natalink.plans.master import build_master
from natalink.plans.scoring import RiskModel
from natalink.plans.selection import CANDIDATES, SelectionResult, train_and_select
from natalink.plans.training import (
    PreparedDataset,
    prepare_fitted_on_train,
    prepare_training,
)
from natalink.runtime.files import Files
from natalink.runtime.session import run_concurrently
from natalink.sources.sinks import read_result, write_result
from natalink.sources.survey import Survey

log = logging.getLogger(__name__)

METRICS_TABLE = "metricas_modelo"
SCORED_TABLE = "datos_con_probabilidad"
IMPORTANCE_TABLE = "importancia_variables"


@dataclass(frozen=True)
class StudySettings:
    """``exclude`` lists features to omit from all models; ``labels`` maps features to display names."""

    seed: int = SEED
    test_share: float = TEST_SHARE
    threshold_metric: str = "f1"
    resample: bool = False
    fit_on_train: bool = False
    result_format: str = "parquet"
    exclude: Sequence[str] = ()
    labels: Mapping[str, str] = field(default_factory=dict)


class Study:
    """Resumable pipeline that commits each stage to a directory under ``output`` on completion.

    Existing stages are read instead of recomputed, so an interrupted study resumes where it
    stopped, and rerunning a finished one is idempotent.
    """

    def __init__(
        self,
        survey: Survey,
        output: str,
        settings: StudySettings = StudySettings(),
        candidates: Mapping[str, Learner] = CANDIDATES,
    ):
        self.survey = survey
        self.settings = settings
        self.candidates = candidates
        self.spark = survey.spark
        self.output = str(output).rstrip("/")
        self._files = Files(self.spark)
        check_threshold_metric(settings.threshold_metric)
        if not self._has("master"):
            check_required_files(survey)
        self._claim_output()

    def run(self) -> DataFrame:
        """Run any remaining stages and return the row count of each stage's output."""
        stages = {
            "linked": self.linked,
            "master": self.master,
            "prepared": self.prepared.table,
            "train": self.prepared.train,
            "test": self.prepared.test,
            **self._results(),
        }
        counts = run_concurrently(self.spark, (df.count for df in stages.values()))
        return create_local_dataframe(
            self.spark, zip(stages, counts), "stage string, n_rows bigint"
        )

    @cached_property
    def linked(self) -> DataFrame:
        return self._deduped_stage(
            "linked", lambda observation: link_survey(self.survey, observation)
        )

    @cached_property
    def master(self) -> DataFrame:
        return self._deduped_stage(
            "master",
            lambda observation: build_master(
                self.linked, self.survey.provinces(), observation
            ),
        )

    @cached_property
    def prepared(self) -> PreparedDataset:
        prepared_df = self._stage("prepared", lambda: self._fresh_preparation.table)
        if not self._has("preparation"):
            self._fresh_preparation.preparation.save(self._path("preparation"))
        return PreparedDataset(
            prepared_df, Preparation.load(self.spark, self._path("preparation"))
        )

    @cached_property
    def model(self) -> RiskModel:
        if not self._has("model"):
            self._selection.winner.with_train_rows(self.prepared.train).save(
                self._path("model")
            )
        return RiskModel.load(self.spark, self._path("model"))

    def top_features(self) -> DataFrame:
        """Return the best model's most important features, with their display labels."""
        return top_features(
            feature_importance(self.spark, self.model), self.settings.labels
        )

    @cached_property
    def _fresh_preparation(self) -> PreparedDataset:
        prepare = (
            prepare_fitted_on_train if self.settings.fit_on_train else prepare_training
        )
        return prepare(self.master, self.settings.test_share, self.settings.seed)

    @cached_property
    def _selection(self) -> SelectionResult:
        settings = self.settings
        return train_and_select(
            self.prepared.without(settings.exclude),
            self.candidates,
            settings.seed,
            settings.threshold_metric,
            settings.resample,
        )

    def _results(self) -> dict[str, DataFrame]:
        builders = {
            METRICS_TABLE: lambda: self._selection.comparison,
            SCORED_TABLE: lambda: evaluation_table(
                self.master, self.prepared, self.model
            ),
            IMPORTANCE_TABLE: lambda: feature_importance(self.spark, self.model),
        }
        result_format = self.settings.result_format
        return {
            name: self._stage(name, compute, result_format)
            for name, compute in builders.items()
        }

    def _stage(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        result_format: str = "parquet",
    ) -> DataFrame:
        if self._has(name):
            return read_result(self.spark, self._path(name))
        stage_df = write_result(compute(), self._path(name), result_format)
        log.info("Stored %s", self._path(name))
        return stage_df

    def _deduped_stage(
        self, name: str, compute: Callable[[Observation], DataFrame]
    ) -> DataFrame:
        is_new = not self._has(name)
        observation = Observation()
        stage_df = self._stage(name, lambda: compute(observation))
        if is_new:
            log_dedup_counts(log, name, observation)
        return stage_df

    def _claim_output(self) -> None:
        """Write the study manifest, or raise if an existing one has different years or settings."""
        path = self._path("study.json")
        learners = {name: repr(learner) for name, learner in self.candidates.items()}
        manifest = {
            "years": self.survey.years(),
            **asdict(self.settings),
            "candidates": learners,
        }
        manifest["exclude"] = sorted(set(self.settings.exclude))
        del manifest["labels"]
        if not self._files.exists(path):
            with self._files.staged(path) as staging_path:
                self._files.write_bytes(
                    staging_path, json.dumps(manifest, indent=1).encode()
                )
        elif json.loads(self._files.read_bytes(path)) != manifest:
            raise ValueError(
                f"{self.output} holds a study with other years or settings"
            )

    def _has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.output}/{name}"
