"""Shared intermediate tables of one run.

The graph feeds candidate generation and login labels; candidates feed the survey labels; labelled pairs
feed four feature branches.  Re-deriving them inside every consumer would multiply the log scans and make
the plans deep.  A ``Stages`` object stores each reused intermediate (graph, candidate snapshots, labelled pairs, feature
tables) once, in the run's folder under the shared checkpoint location, and hands out the stored copy:
lineage is cut, every consumer scans a small Parquet table, and an executor lost mid-run costs only the
stage it was working on.  Intermediates with a single consumer stay lazy plans inside that consumer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthlink.config import DEFAULTS, Params
from hearthlink.operators import candidates as c
from hearthlink.operators import graph as g
from hearthlink.operators import labels as lb
from hearthlink.sources.sinks import new_run_folder, path_exists, read_stored, write_table
from hearthlink.sources.tables import inputs


class Stages:
    def __init__(self, spark: SparkSession, base: str, p: Params = DEFAULTS, root: str | None = None,
                 reuse: tuple[str, ...] = ()):
        self.spark = spark
        self.base = base
        self.p = p
        self.t = inputs(spark, base)
        self.root = root or new_run_folder(spark, "run")
        # Stages that an earlier complete run under the same root may already have stored.
        self.reuse = set(reuse)
        self._stored: dict[str, DataFrame] = {}

    def store(self, name: str, build: Callable[[], DataFrame], **layout) -> DataFrame:
        """Write ``build()`` once as ``<root>/<name>`` and return the stored table."""
        if name not in self._stored:
            path = f"{self.root}/{name}"
            if not (name in self.reuse and path_exists(self.spark, path + "/_SUCCESS")):
                write_table(build(), path, mode="overwrite", **layout)
            self._stored[name] = read_stored(self.spark, path)
        return self._stored[name]

    def lazy(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build once per run but keep as a plan: for intermediates that feed a single stored stage."""
        if name not in self._stored:
            self._stored[name] = build()
        return self._stored[name]

    def stored_names(self) -> list[str]:
        return list(self._stored)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Graph ---------------------------------------------------------------------------------------------
    def graph(self) -> DataFrame:
        p, t = self.p, self.t
        activity = lambda: g.device_ip_activity(t.impressions, t.devices, t.app_catalog, p.country)
        return self.store(
            "graph",
            lambda: g.device_ip_graph(self.store("activity", activity), p.max_devices_per_ip, p.max_ip_rank),
            distribute_by=("device_id",), sort_by=("ip", "device_id"),
        )

    # Candidates ----------------------------------------------------------------------------------------
    def recent(self) -> DataFrame:
        return c.recent_sessions(self.t.sessions, self.p.recent_since)

    def engaged(self, registered: bool) -> DataFrame:
        p = self.p
        engaged = self.store("engaged", lambda: c.engagement(self.recent(), self.t.devices, p.as_of, p.lookback_days, p.tenure_days,
                                                            p.min_manual_seconds))
        return c.in_state(engaged, registered)

    def view_time(self) -> DataFrame:
        return self.store("ott_view_time", lambda: c.device_view_time(self.recent()))

    def colocated(self, registered: bool) -> DataFrame:
        keys = c.phone_keys_registered(self.t.devices) if registered else c.phone_keys_anonymous(self.t.messaging_ids)
        return self.lazy(
            f"colocated_{'registered' if registered else 'anonymous'}",
            lambda: c.colocated_pairs(self.graph(), self.engaged(registered), keys, self.view_time(), registered),
        )

    def candidates(self, registered: bool) -> DataFrame:
        """The candidate snapshot: (ip, account_id | messaging_id, ott_device_id, ott_app)."""
        key = "account_id" if registered else "messaging_id"
        return self.store(
            f"candidates_{'registered' if registered else 'anonymous'}",
            lambda: c.most_active_ott(self.colocated(registered)).withColumnRenamed("mobile_key", key),
        )

    # Labels --------------------------------------------------------------------------------------------
    def survey_labels(self, registered: bool, dismissed: bool = False) -> DataFrame:
        t, p = self.t, self.p

        def build() -> DataFrame:
            if registered:
                return lb.survey_labels_registered(self.candidates(True), t.survey_responses, t.devices,
                                                   t.messaging_ids, p.registered_campaigns, dismissed=dismissed)
            return lb.survey_labels_anonymous(self.candidates(False), t.survey_responses, t.messaging_ids,
                                              p.anonymous_campaigns, dismissed)

        name = f"survey_labels_{'registered' if registered else 'anonymous'}"
        return self.lazy(f"{name}_dismissed" if dismissed else name, build)

    def exclusive_pairs(self) -> DataFrame:
        return self.store(
            "exclusive_pairs",
            lambda: lb.exclusive_pairs(lb.consistent_labels(self.survey_labels(True), self.survey_labels(False))),
        )

    def login_labels(self) -> DataFrame:
        t, w = self.t, self.p.login_window

        def build() -> DataFrame:
            dual = lb.dual_platform_accounts(lb.active_account_devices(t.impressions, t.devices, w.start, w.end))
            return lb.login_labels(lb.primary_device_ips(dual, self.graph()))

        return self.store("login_labels", build)
