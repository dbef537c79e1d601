"""Match backups to companies using their exported file and folder names."""

from pyspark.sql import DataFrame

from ledgerlift.functions import cells
from ledgerlift.operators.backup_files import find_backup_roots
from ledgerlift.operators.frames import aggregate, empty, with_columns
from ledgerlift.operators.skew import lookup
from ledgerlift.storage import stage

_ENTRY_SCHEMA = "company_id bigint, backup_name string, fault string"
_MANUAL_ASSIGNMENT_SCHEMA = "backup string, company_id bigint"


def _name_match_key(name: str) -> str:
    return cells.normalize_name(cells.text(name))


def match_backups_to_companies(
    listing: DataFrame,
    companies: DataFrame,
    entries: DataFrame | None = None,
    manual_assignments: DataFrame | None = None,
) -> DataFrame:
    """Return one row per backup with its matched company or the reason it is unassigned.

    A backup is matched on its own name and the folder names in its root path, with date suffixes
    removed. Candidates are companies with any of these names, ignoring ASCII case and repeated
    spaces. ``status`` is the backup's ``fault``, ``unnamed``, ``unknown``, ``ambiguous``,
    ``duplicate`` (another backup maps to the same company) or ``assigned``.

    Args:
        listing: the backup file listing; its ``company_id`` is returned as ``backup_id``.
        companies: one ``company_name`` per ``company_id``.
        entries: each backup's name and ``fault``, if the backups were read from a folder.
        manual_assignments: user overrides mapping a ``backup`` name or id to a ``company_id``. An
            integer backup name is treated as an assignment to that company id. Manual assignments
            take precedence over name matches.
    """
    spark = listing.sparkSession
    entries = empty(spark, _ENTRY_SCHEMA) if entries is None else entries
    manual_assignments = (
        empty(spark, _MANUAL_ASSIGNMENT_SCHEMA)
        if manual_assignments is None
        else manual_assignments
    )

    part_without_date = rf"regexp_replace({cells.text('part')}, r'_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', '')"
    parts = f"transform(array_append(split(nvl(root, ''), '/'), own_name), part -> {part_without_date})"
    backups = stage(
        with_columns(
            find_backup_roots(listing).join(entries, "company_id", "full"),
            own_name=r"regexp_replace(backup_name, r'(?i)\.zip\z', '')",
            names=f"array_distinct(array_compact(transform({parts}, n -> {_name_match_key('n')})))",
            backup="coalesce(backup_name, string(company_id))",
        ).withColumnRenamed("company_id", "backup_id")
    )

    # Pre-aggregate companies by name to avoid a many-to-many join on shared names.
    candidate_aggs = {"candidates": "sum(candidates)", "company_id": "min(company_id)"}
    company_names = with_columns(
        companies, name=_name_match_key("company_name"), candidates="1L"
    )
    backup_names = backups.selectExpr("backup_id", "explode(names) AS name")
    matches = lookup(
        backup_names,
        aggregate(company_names, ["name"], **candidate_aggs),
        ["name"],
        how="inner",
    )
    overrides = aggregate(
        manual_assignments.selectExpr(
            "string(backup) AS backup", "bigint(company_id) AS chosen"
        ),
        ["backup"],
        chosen="IF(min(chosen) = max(chosen), min(chosen), NULL)",
    )
    backup_matches = backups.join(
        aggregate(matches, ["backup_id"], **candidate_aggs), "backup_id", "left"
    )
    assignments = backup_matches.join(overrides, "backup", "left").selectExpr(
        "* EXCEPT (candidates, company_id)",
        "nvl(candidates, 0) AS candidates",
        r"""nvl(chosen, IF(own_name RLIKE r'\A-?[0-9]+\z', try_cast(own_name AS long), NULL))
            AS choice""",
        "nvl(choice, IF(candidates = 1, company_id, NULL)) AS company_id",
    )
    assignment_counts = aggregate(
        assignments.filter("company_id IS NOT NULL AND fault IS NULL"),
        ["company_id"],
        claimants="count(*)",
        choosers="count(choice)",
    )
    return lookup(assignments, assignment_counts, ["company_id"]).selectExpr(
        "backup_id",
        "nvl(root, '') AS root",
        "nvl(files, 0) AS files",
        "candidates",
        "company_id",
        """CASE WHEN fault IS NOT NULL THEN fault
                WHEN choice IS NOT NULL THEN IF(choosers > 1, 'duplicate', 'assigned')
                WHEN size(names) = 0 THEN 'unnamed'
                WHEN candidates = 0 THEN 'unknown'
                WHEN candidates > 1 THEN 'ambiguous'
                WHEN claimants > 1 THEN 'duplicate' ELSE 'assigned' END AS status""",
        "backup_name",
    )
