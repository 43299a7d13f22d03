"""Concurrent execution of job steps, with retries, resumable runs and a run record."""

import contextvars
import json
import logging
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sitetally.sinks.folders import Folder

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """Raised when a step exhausts its retries, after all steps that do not depend on it have run."""


@dataclass(frozen=True)
class Step:
    """An idempotent unit of work. `action` may return metrics for the run record."""

    name: str
    action: Callable[[], dict | None]
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class RunOptions:
    """Run ID and retry settings. Rerunning with the same `run_id` skips completed steps."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    retries: int = 2
    retry_delay_s: float = 5.0


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [
            future.result()
            for future in [_submit(pool, spark, action) for action in actions]
        ]


def shared[T](func: Callable[[], T]) -> Callable[[], T]:
    """Memoize `func` across threads. One caller runs it while the others wait; if it fails, the next retries."""
    lock, cached_func = threading.Lock(), cache(func)

    def get_result() -> T:
        with lock:
            return cached_func()

    return get_result


def run_steps(
    target: Folder,
    job_name: str,
    steps: Sequence[Step],
    metrics_schema: str,
    options: RunOptions | None = None,
) -> DataFrame:
    """Run each step as soon as its dependencies, which must precede it in `steps`, have succeeded.

    The run record, one row per step, is written to `runs/JOB/RUN_ID` under `target` and returned.
    It is written even if the run fails. `metrics_schema` describes the metrics the actions return.
    """
    options = options or RunOptions()
    run_folder = target / "runs" / job_name / options.run_id
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            upstream = [futures[name] for name in step.needs]
            futures[step.name] = _submit(
                pool,
                target.spark,
                _run_step,
                step,
                upstream,
                run_folder / "finished",
                options,
            )
    results = [future.result() for future in futures.values()]

    record_file = f"record-{sum(name.startswith('record-') for name in run_folder.names()) + 1}.json"
    run_folder.write_text(
        record_file, "".join(json.dumps(result) + "\n" for result in results)
    )
    failures = [
        f"{result['step']}: {result['error']}"
        for result in results
        if result["status"] == "failed"
    ]
    if failures:
        raise RunFailed(
            "\n".join([f"{job_name} run {options.run_id} failed", *failures])
        )
    schema = f"step string, status string, attempts int, {metrics_schema}"
    return target.spark.read.schema(schema).json((run_folder / record_file).path)


def _run_step(
    step: Step, needed: Sequence[Future], finished: Folder, options: RunOptions
) -> dict:
    if any(future.result()["status"] != "done" for future in needed):
        return {"step": step.name, "status": "blocked", "attempts": 0}
    success_marker = f"{step.name}.json"
    if (finished / success_marker).exists():
        return json.loads(finished.read_text(success_marker))
    result = {"step": step.name, **_run_with_retries(step, options)}
    if result["status"] == "done":
        finished.write_text(success_marker, json.dumps(result))
    return result


def _run_with_retries(step: Step, options: RunOptions) -> dict:
    attempts = 1
    while True:
        try:
            return {"status": "done", "attempts": attempts, **(step.action() or {})}
        except Exception as error:
            log.warning(
                "attempt %d of step %s failed", attempts, step.name, exc_info=True
            )
            if attempts > options.retries:
                return {
                    "status": "failed",
                    "attempts": attempts,
                    "error": f"{type(error).__name__}: {error}",
                }
        time.sleep(options.retry_delay_s)
        attempts += 1


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable, *args
) -> Future:
    """Submit `func` to the thread pool, propagating the caller's job group and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(func), *args
    )
