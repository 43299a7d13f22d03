import json
from collections import Counter

import pytest

from sitetally.runs import RunFailed, RunOptions, Step, run_steps
from tests.support import collect_sorted_rows


class Work:
    """Fake job whose steps count their calls and fail a configured number of times before succeeding."""

    def __init__(self, **failures: int):
        self.failures = Counter(failures)
        self.calls = Counter()

    def step(self, name: str, *dependencies: str) -> Step:
        def action() -> dict:
            self.calls[name] += 1
            if self.calls[name] <= self.failures[name]:
                raise OSError("made-up outage")
            return {"stored": len(name)}

        return Step(name, action, dependencies)

    def run(self, target, run_id: str = "today"):
        steps = [self.step("load"), self.step("other"), self.step("report", "load")]
        return run_steps(
            target, "job", steps, "stored int", RunOptions(run_id, retry_delay_s=0)
        )


def test_failing_step_is_retried_twice(target):
    assert collect_sorted_rows(Work(load=2).run(target)) == [
        ("load", "done", 3, 4),
        ("other", "done", 1, 5),
        ("report", "done", 1, 6),
    ]


def test_failure_is_recorded_and_blocks_only_downstream_steps(target):
    job = Work(load=3)
    with pytest.raises(RunFailed, match="load: OSError: made-up outage"):
        job.run(target)
    step_records = map(
        json.loads, (target / "runs/job/today").read_text("record-1.json").splitlines()
    )
    assert {row["step"]: row["status"] for row in step_records} == {
        "load": "failed",
        "other": "done",
        "report": "blocked",
    }
    assert job.calls == {"load": 3, "other": 1}


def test_restart_skips_completed_steps_and_new_run_executes_all(target):
    job = Work(load=3)
    with pytest.raises(RunFailed):
        job.run(target)
    assert collect_sorted_rows(job.run(target), "step", "stored") == [
        ("load", 4),
        ("other", 5),
        ("report", 6),
    ]
    assert job.calls == {"load": 4, "other": 1, "report": 1}
    job.run(target, "tomorrow")
    assert job.calls == {"load": 5, "other": 2, "report": 2}
