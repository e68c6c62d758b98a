"""Export the shop's Parquet tables as text and CSV input files for the load jobs."""

from cartloom.plans.loads import InputFiles
from cartloom.session import run_concurrently
from cartloom.sources import action_log, files, ratings, records
from cartloom.sources.shop import Shop
from cartloom.storage import paths


def write_input_files(shop: Shop, output_dir: str) -> InputFiles:
    """Write ``users``, ``items``, ``ratings``, ``access_log`` and ``action_log`` under ``output_dir``, which must not exist."""
    file_system, path = paths.resolve(shop.spark, output_dir)
    if file_system.exists(path):
        raise FileExistsError(f"{output_dir} exists already.")
    inputs = InputFiles(
        *(
            paths.join(output_dir, name)
            for name in ("access_log", "ratings", "users", "items")
        )
    )
    run_concurrently(
        shop.spark,
        lambda: records.USERS.write_files(shop.users, inputs.users),
        lambda: records.ITEMS.write_files(shop.items, inputs.items),
        lambda: ratings.write_files(shop.ratings, inputs.ratings),
        lambda: files.write_lines(shop.table("access_log"), inputs.log),
        lambda: action_log.write_files(
            shop.table("action_log"), paths.join(output_dir, "action_log")
        ),
    )
    return inputs
