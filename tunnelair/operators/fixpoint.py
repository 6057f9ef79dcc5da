"""Fixed-point iteration: repeat a DataFrame transformation until it converges."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.workspace import store

_STEPS_PER_CYCLE = 6


def settle(
    initial_state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    unsettled: Column,
    n_rows: int,
    approximate: bool = False,
) -> DataFrame:
    """Apply `step` until no row matches the `unsettled` predicate, with no iteration limit.

    The state, of at most `n_rows` rows, is checkpointed to shared storage after each step, and the
    same write counts the unconverged rows. If the state fits in one block, the write would cost
    more than the step, so it is checkpointed only once per cycle of `_STEPS_PER_CYCLE` steps.

    Steps past an exact fixed point are no-ops. An `approximate` iteration keeps changing, so it
    always stops on a cycle boundary, which makes its result independent of the state size.
    """
    is_small = n_rows <= settings.block_rows(initial_state.sparkSession)
    state, previous_checkpoint = initial_state, None
    for n_steps in count(1):
        state = step(state)
        is_cycle_end = n_steps % _STEPS_PER_CYCLE == 0
        if is_small and not is_cycle_end:
            continue
        checkpoint = store(state, n_unsettled=F.count_if(unsettled))
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
        if not checkpoint.metrics["n_unsettled"] and (is_cycle_end or not approximate):
            return checkpoint.frame
        state = checkpoint.frame
        previous_checkpoint = checkpoint
