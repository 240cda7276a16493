"""Compare every query expressible in SQL against its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterfeed.plans.delivery import queries as delivery
from rosterfeed.plans.delivery import sql as delivery_sql
from rosterfeed.plans.enrolment import queries as enrolment
from rosterfeed.plans.enrolment import sql as enrolment_sql
from rosterfeed.plans.history import queries as history
from rosterfeed.plans.history import sql as history_sql
from rosterfeed.plans.identity import queries as identity
from rosterfeed.plans.identity import sql as identity_sql
from rosterfeed.plans.ledger import queries as ledger
from rosterfeed.plans.ledger import sql as ledger_sql
from rosterfeed.plans.quality import queries as quality
from rosterfeed.plans.quality import sql as quality_sql
from rosterfeed.plans.students import queries as students
from rosterfeed.plans.students import sql as students_sql
from rosterfeed.plans.workforce import queries as workforce
from rosterfeed.plans.workforce import sql as workforce_sql
from rosterfeed.sources.scratch import scratch_scope
from tests.support import DATA_SETS, assert_matches_sql, data_set

EXPECTED_SQL = {
    workforce.workforce_feed_run: workforce_sql.WORKFORCE_RUN_TOTALS,
    workforce.workforce_roster_build: workforce_sql.WORKFORCE_ROSTER,
    workforce.workforce_feed_export: workforce_sql.WORKFORCE_FEED_LINES,
    workforce.workforce_feed_readback: workforce_sql.WORKFORCE_FEED_READBACK,
    workforce.workforce_members: workforce_sql.WORKFORCE_MEMBERS,
    workforce.open_assignments: workforce_sql.OPEN_ASSIGNMENTS,
    workforce.jobs_in_effect: workforce_sql.JOBS_IN_EFFECT,
    workforce.registered_college: workforce_sql.REGISTERED_COLLEGE,
    workforce.workforce_contact_lookup: workforce_sql.WORKFORCE_CONTACT_LOOKUP,
    workforce.workforce_address_lookup: workforce_sql.WORKFORCE_ADDRESS_LOOKUP,
    workforce.ambiguous_lookup_report: workforce_sql.AMBIGUOUS_LOOKUPS,
    workforce.workforce_exclusion_reasons: workforce_sql.WORKFORCE_EXCLUSION_REASONS,
    workforce.workforce_rule_change_impact: workforce_sql.RULE_CHANGE_IMPACT,
    workforce.workforce_feed_delta: workforce_sql.WORKFORCE_FEED_DELTA,
    workforce.workforce_history_merge: workforce_sql.WORKFORCE_HISTORY,
    workforce.upcoming_workforce_exits: workforce_sql.UPCOMING_EXITS,
    students.student_feed_run: students_sql.NEXT_TERM_FEED_LINES,
    students.student_roster_build: students_sql.STUDENT_ROSTER,
    students.student_feed_export: students_sql.STUDENT_FEED_LINES,
    students.student_feed_readback: students_sql.STUDENT_FEED_READBACK,
    students.student_feed_delta: students_sql.STUDENT_FEED_DELTA,
    students.latest_curriculum: students_sql.LATEST_CURRICULUM,
    students.active_students: students_sql.ACTIVE_STUDENTS,
    students.latest_contacts: students_sql.LATEST_CONTACTS,
    students.mailing_address: students_sql.MAILING_ADDRESS,
    students.current_addresses: students_sql.CURRENT_ADDRESSES,
    students.student_exclusion_reasons: students_sql.STUDENT_EXCLUSION_REASONS,
    students.students_missed_by_term_floor: students_sql.MISSED_BY_TERM_FLOOR,
    students.curriculum_order_discrepancies: students_sql.CURRICULUM_ORDER_DISCREPANCIES,
    students.truncated_phone_numbers: students_sql.GARBLED_PHONES,
    delivery.feed_delivery_run: delivery_sql.DELIVERED_RECORDS,
    delivery.feed_reconciliation: delivery_sql.RECONCILED_SIGN_ONS,
    delivery.stale_feed_members: delivery_sql.STALE_MEMBERS,
    ledger.ledger_register_requests: ledger_sql.LEDGER_WITH_REQUESTS,
    ledger.ledger_validate_states: ledger_sql.STATE_VERDICTS,
    ledger.ledger_fulfil_grants: ledger_sql.FULFILLED_LEDGER,
    ledger.ledger_purge: ledger_sql.PURGED_LEDGER,
    ledger.ledger_active_token: ledger_sql.ACTIVE_TOKEN,
    ledger.ledger_coverage_gaps: ledger_sql.COVERAGE_STRETCHES,
    ledger.ledger_blocked_states: ledger_sql.BLOCKED_STATES,
    ledger.ledger_handshake_funnel: ledger_sql.HANDSHAKE_FUNNEL,
    history.job_validity_intervals: history_sql.JOB_VALIDITY_INTERVALS,
    history.job_department_at_effect: history_sql.JOB_DEPARTMENT_AT_EFFECT,
    history.retroactive_job_changes: history_sql.RETROACTIVE_JOB_CHANGES,
    history.monthly_headcount_backfill: history_sql.MONTHLY_HEADCOUNT,
    history.employment_spells: history_sql.EMPLOYMENT_SPELLS,
    history.department_transfers: history_sql.DEPARTMENT_TRANSFERS,
    history.primary_contract_overlaps: history_sql.PRIMARY_CONTRACT_OVERLAPS,
    history.organisation_interval_audit: history_sql.ORGANISATION_INTERVAL_AUDIT,
    history.organisation_headcount_rollup: history_sql.ORGANISATION_HEADCOUNT_ROLLUP,
    history.reporting_chains: history_sql.REPORTING_CHAINS,
    enrolment.registration_standing: enrolment_sql.REGISTRATION_STANDING,
    enrolment.enrolment_census: enrolment_sql.ENROLMENT_CENSUS,
    enrolment.cohort_retention: enrolment_sql.COHORT_RETENTION,
    enrolment.program_switches: enrolment_sql.PROGRAM_SWITCHES,
    identity.former_id_crosswalk: identity_sql.FORMER_ID_CROSSWALK,
    identity.identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    quality.feed_unsafe_values: quality_sql.UNSAFE_VALUES,
    quality.feed_overlong_rows: quality_sql.OVERLONG_ROWS,
    quality.feed_repeated_sign_ons: quality_sql.REPEATED_SIGN_ONS,
    quality.feed_disagreements: quality_sql.FEED_DISAGREEMENTS,
    quality.contact_completeness: quality_sql.CONTACT_COMPLETENESS,
    quality.source_snapshot_load: quality_sql.SNAPSHOT_COUNTS,
    quality.source_orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.source_version_conflicts: quality_sql.VERSION_CONFLICTS,
    quality.placeholder_value_scan: quality_sql.PLACEHOLDER_VALUES,
}


@pytest.fixture(scope="module", params=DATA_SETS)
def comparisons(request, spark, odd_folder):
    """Run the selected comparisons concurrently, since one query on small tables uses few cores."""

    def compare_to_sql(query, data_path):
        with scratch_scope(spark):
            assert_matches_sql(query(spark, data_path), data_path, EXPECTED_SQL[query])

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    with data_set(spark, request.param, odd_folder) as data_path, ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            query: pool.submit(compare_to_sql, query, data_path)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
