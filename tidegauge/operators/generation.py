"""Distributed batch inference with a user-supplied text model."""

import json
import math
import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from threading import Thread
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tidegauge.operators.requests import TARGET_KEY, choose_by_route
from tidegauge.operators.snapshots import with_payload
from tidegauge.schemas import struct_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REPLY_SCHEMA = "day date, chain string, request_id bigint, model string, reply_text string, error_text string"


class GenerateFn(Protocol):
    """Callable that invokes a text model once. It runs on executors, in multiple threads, and may be retried."""

    def __call__(
        self, prompt: str, payload: str, *, temperature: float, max_tokens: int
    ) -> str | None: ...


@dataclass(frozen=True)
class Prompts:
    """Prompts sent with the payload, one per route."""

    anomaly: str = (
        "The JSON below lists the bridges that were flagged on one chain and day, with their stablecoin flows. "
        "Brief an operations team in about 200 words of plain English: say first which bridge stands out, "
        "quote its net flow, transfers and wallets per token, offer a few possible causes without "
        "overstating them, and close with what to check next."
    )
    contrast: str = (
        "The JSON below compares one chain's stablecoin bridge flows with the previous day and week; no "
        "bridge was flagged. Brief an operations team in about 200 words of plain English: begin with "
        "'No significant anomaly', describe the chain's totals against both baselines, name the largest "
        "bridge and token flows with their shares, explain why the day looks ordinary, and suggest one "
        "thing to watch."
    )


@dataclass(frozen=True)
class TextModel:
    """A text model and its inference settings.

    Each task runs ``calls_per_task`` concurrent calls, each with a timeout of ``timeout_seconds``. A task handles
    about ``targets_per_task`` targets, which limits the work redone after an executor is lost. Replies are yielded
    in waves of ``tasks_per_core`` tasks per core, which limits the work redone after a job is interrupted.
    """

    name: str
    generate: GenerateFn
    prompts: Prompts = Prompts()
    temperature: float = 0.2
    max_tokens: int = 900
    calls_per_task: int = 4
    timeout_seconds: float = 120
    targets_per_task: int = 100
    tasks_per_core: int = 4


def with_prompt(payloads: DataFrame, prompts: Prompts) -> DataFrame:
    """Add the ``prompt`` for each row's route."""
    return payloads.withColumn(
        "prompt", choose_by_route(prompts.anomaly, prompts.contrast)
    )


def generate_replies(
    routes: DataFrame, rows: DataFrame, model: TextModel
) -> Iterator[DataFrame]:
    """Yield one DataFrame of model replies per wave, given materialized routes and their rows.

    The columns are ``day, chain, request_id, model, reply_text, error_text``. A call that fails or times out affects
    only its own row. Model output is non-deterministic, so materialize each wave before reading it more than once.
    """

    def call_model(future: Future, prompt: str, payload: str) -> None:
        try:
            text = model.generate(
                prompt,
                payload,
                temperature=model.temperature,
                max_tokens=model.max_tokens,
            )
            # Round-trip through UTF-8 so that an invalid reply fails its own row instead of the whole task.
            future.set_result(None if text is None else text.encode().decode())
        except Exception as error:
            future.set_exception(error)

    def process_target(target: dict) -> dict:
        future = Future()
        # A hung call cannot be cancelled, so run it in a daemon thread that can be abandoned on timeout.
        Thread(
            target=call_model,
            args=(future, target["prompt"], target["payload_json"]),
            daemon=True,
        ).start()
        try:
            return target | {"reply_text": future.result(model.timeout_seconds)}
        except Exception as error:
            return target | {"error_text": ascii(error)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(model.calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(process_target, batch.to_pylist())), schema
                )

    schema = to_arrow_schema(struct_type(_REPLY_SCHEMA))
    num_targets = routes.count()
    num_cores = routes.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        num_targets / (num_cores * model.tasks_per_core * model.targets_per_task)
    )
    for wave in range(num_waves):
        # Calls are slow regardless of row size, so size tasks by target count. The same tasks build the payloads.
        num_tasks = max(
            min(num_targets, num_cores),
            math.ceil(num_targets / num_waves / model.targets_per_task),
        )
        in_wave = pmod(xxhash64(*TARGET_KEY), num_waves) == wave
        payloads = with_payload(
            *(
                df.where(in_wave).repartition(num_tasks, *TARGET_KEY)
                for df in (routes, rows)
            )
        )
        prompted = with_prompt(payloads, model.prompts).withColumn(
            "model", lit(model.name)
        )
        model_inputs = prompted.select(
            *TARGET_KEY, "request_id", "model", "prompt", "payload_json"
        )
        yield model_inputs.mapInArrow(process_batches, _REPLY_SCHEMA)


def write_headline(
    prompt: str, payload: str, *, temperature: float, max_tokens: int
) -> str:
    """Summarize the largest flow in one line. A rule-based ``GenerateFn`` that needs no language model."""
    snapshot = json.loads(payload)
    if "evidence" in snapshot:
        verdict = "Abnormal flows"
        flows = snapshot["evidence"]
        net_field = "net_usd"
    else:
        verdict = "No significant anomaly"
        flows = snapshot["contrast"][1:]
        net_field = "net_usd_d"
    if not flows or flows[0][net_field] is None:
        return ""
    largest = flows[0]
    return (
        f"{verdict} on {snapshot['chain']} for {snapshot['date']}. The largest net flow was "
        f"{float(largest[net_field]):+,.2f} USD in {largest['token_symbol']} at {largest['bridge']}."
    )


HEADLINE_MODEL = TextModel("headline-rules", write_headline, calls_per_task=1)
