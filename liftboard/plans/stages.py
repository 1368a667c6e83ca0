"""The stages that most jobs share, computed once for a feed and stored.

The season baseline, the primary passers and the stints depend on the seasons,
season type and positions analysed, but on no threshold. They are the only stages
that read the whole feed. The first job that needs them writes them below the shared
folder; later ones, also of other sessions, read them from there as long as no file
of the feed has changed. Stages of earlier states of the feed are not removed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from liftboard.config import AnalysisConfig
from liftboard.plans.analysis import Analysis, analyze
from liftboard.session import lasting_dir
from liftboard.sources import scan_weekly
from liftboard.sources.files import exists, files_now

STORED = ("baseline", "primary", "stints")


def stage_parameters(cfg: AnalysisConfig) -> tuple:
    """The parameters that the stored stages depend on."""
    return cfg.first_season, cfg.last_season, cfg.season_type, cfg.positions, cfg.passer_position


def _folder(spark: SparkSession, source: str, cfg: AnalysisConfig) -> str:
    """The folder for the stages of ``source`` as it is now."""
    state = repr((sorted(files_now(spark, source)), stage_parameters(cfg)))
    return os.path.join(lasting_dir(spark, "stages", source), hashlib.sha1(state.encode()).hexdigest()[:16])


def stored_analysis(spark: SparkSession, source: str, cfg: AnalysisConfig | None = None) -> Analysis:
    """The analysis of the feed at ``source``, with all stages after the stints built on the stored ones."""
    cfg = cfg or AnalysisConfig()
    weekly = scan_weekly(spark, source, cfg.seasons)
    base = _folder(spark, source, cfg)
    announced = os.path.join(base, "complete")
    if not exists(spark, announced):
        # Each writer has a folder of its own and announces it when all is there, so
        # a stop or another writer at the same time leaves no half-written stage in use.
        name, lazy = uuid.uuid4().hex, analyze(weekly, cfg)
        primary = _write(spark, lazy.primary, os.path.join(base, name, "primary"))
        baseline = _write(spark, lazy.baseline, os.path.join(base, name, "baseline"))
        stints = analyze(weekly, cfg, primary=primary, baseline=baseline).stints
        _write(spark, stints, os.path.join(base, name, "stints"))
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(announced)
    name = min(r.name for r in spark.read.schema("name string").parquet(announced).collect())
    return analyze(weekly, cfg, **{stage: spark.read.parquet(os.path.join(base, name, stage)) for stage in STORED})


def _write(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)
