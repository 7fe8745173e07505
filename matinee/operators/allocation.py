"""Parallel allocation of limited stock in priority order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, row_number

from matinee.operators.ranking import add_running_counts
from matinee.operators.reshape import union_all
from matinee.sources.scratch import IterationCheckpointer, materialize

_ALLOCATION_COLUMNS = ["person", "item", "wish_no"]


def allocate_by_priority(preferences: DataFrame) -> DataFrame:
    """Allocate each person their top preference still in stock, in priority order (serial dictatorship).

    Each pass processes all item queues at once. A preference is dropped if the people ahead who
    rank the item first would exhaust its stock. It is guaranteed if stock would remain even if
    everyone ahead took the item. A person whose top remaining preference is guaranteed is allocated
    that item and removed from the queues. Each pass resolves at least the highest-priority person,
    and usually more than half of those remaining.

    Args:
        preferences: person, priority, item, wish_no and the item's stock; one row per person and item.
            Higher priority goes first, with ties broken by ascending person.

    Returns:
        One row per person with the allocated item and wish_no, both null if all their choices ran out.
    """
    checkpointer = IterationCheckpointer(preferences.sparkSession, "queues")
    queues = checkpointer.store(
        _flag_top_preference(preferences).withColumn("settled", lit(False))
    )
    people = materialize(queues.filter("is_best").select("person"), "people")
    row_count = queues.count()
    allocations = []
    while True:
        queues = checkpointer.store(_run_allocation_pass(queues, row_count))
        allocations.append(
            materialize(
                queues.filter("settled").select(*_ALLOCATION_COLUMNS), "granted"
            )
        )
        row_count, pending_count = queues.agg(
            count("*"), expr("count_if(NOT settled)")
        ).first()
        if pending_count == 0:
            return people.join(union_all(allocations), "person", "left")


def _flag_top_preference(preferences: DataFrame) -> DataFrame:
    top_rank = F.min("wish_no").over(Window.partitionBy("person"))
    return preferences.withColumn("is_best", col("wish_no") == top_rank)


def _run_allocation_pass(queues: DataFrame, row_count: int) -> DataFrame:
    """Run one pass, deducting the previous pass's allocations from the stock of rows later in each queue."""
    with_counts = add_running_counts(
        queues,
        ["item"],
        [desc("priority"), "person"],
        row_count=row_count,
        place=row_number(),
        firm=count_if("is_best"),
        taken=count_if("settled"),
    )
    feasible = with_counts.filter("NOT settled AND firm - int(is_best) < stock")
    first_guaranteed = expr("min(if(place <= stock, wish_no, NULL))").over(
        Window.partitionBy("person")
    )
    return (
        _flag_top_preference(feasible.withColumn("first_safe", first_guaranteed))
        .filter("(wish_no > first_safe) IS NOT TRUE")
        .withColumns(
            {
                "stock": expr("stock - taken"),
                "settled": expr("is_best AND place <= stock"),
            }
        )
        .select(*queues.columns)
    )
