"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from acctlake.plans import history, in_place, loads, maintenance, quality, reports, summaries
from tests.conftest import assert_same_rows

CASES = [
    (reports.row_counts, reports.ROW_COUNTS_SQL),
    (reports.domain_values, reports.DOMAIN_VALUES_SQL),
    (reports.blank_name_count, reports.BLANK_NAME_COUNT_SQL),
    (reports.logins_by_state, reports.LOGINS_BY_STATE_SQL),
    (reports.recent_errors, reports.RECENT_ERRORS_SQL),
    (reports.string_functions, reports.STRING_FUNCTIONS_SQL),
    (reports.date_functions, reports.DATE_FUNCTIONS_SQL),
    (reports.numeric_and_conditional, reports.NUMERIC_AND_CONDITIONAL_SQL),
    (reports.logins_by_day_and_state, reports.LOGINS_BY_DAY_AND_STATE_SQL),
    (reports.surname_frequencies, reports.SURNAME_FREQUENCIES_SQL),
    (reports.user_credentials, reports.USER_CREDENTIALS_SQL),
    (reports.reset_status, reports.RESET_STATUS_SQL),
    (reports.logins_between, reports.LOGINS_BETWEEN_SQL),
    (reports.users_without_credential, reports.USERS_WITHOUT_CREDENTIAL_SQL),
    (reports.orphan_credentials, reports.ORPHAN_CREDENTIALS_SQL),
    (reports.users_requiring_reset, reports.USERS_REQUIRING_RESET_SQL),
    (reports.users_if_any_reset, reports.USERS_IF_ANY_RESET_SQL),
    (reports.with_user_state, reports.WITH_USER_STATE_SQL),
    (reports.latest_password_changes, reports.LATEST_PASSWORD_CHANGES_SQL),
    (reports.credential_by_user, reports.CREDENTIAL_BY_USER_SQL),
    (reports.users_by_ids, reports.USERS_BY_IDS_SQL),
    (reports.blank_name_users, reports.BLANK_NAME_USERS_SQL),
    (reports.find_by_surname, reports.FIND_BY_SURNAME_SQL),
    (reports.public_users, reports.PUBLIC_USERS_SQL),
    (reports.safe_credentials, reports.SAFE_CREDENTIALS_SQL),
    (reports.consistency_report, reports.CONSISTENCY_REPORT_SQL),
    (summaries.account_totals, summaries.ACCOUNT_TOTALS_SQL),
    (reports.password_age_by_state, reports.PASSWORD_AGE_BY_STATE_SQL),
    (reports.stale_active_credentials, reports.STALE_ACTIVE_CREDENTIALS_SQL),
    (quality.null_violations, quality.NULL_VIOLATIONS_SQL),
    (quality.length_violations, quality.LENGTH_VIOLATIONS_SQL),
    (quality.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.unique_violations, quality.UNIQUE_VIOLATIONS_SQL),
    (quality.check_violations, quality.CHECK_VIOLATIONS_SQL),
    (quality.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
    (quality.validate_accounts, quality.VALIDATE_ACCOUNTS_SQL),
    (quality.illegal_activations, quality.ILLEGAL_ACTIVATIONS_SQL),
    (quality.coerce_credential_state, quality.COERCE_CREDENTIAL_STATE_SQL),
    (quality.repair_credential_states, quality.REPAIR_CREDENTIAL_STATES_SQL),
    (quality.dedupe_usuario, quality.DEDUPE_USUARIO_SQL),
    (quality.quarantine_invalid_users, quality.QUARANTINE_INVALID_USERS_SQL),
    (quality.duplicate_account_groups, quality.DUPLICATE_ACCOUNT_GROUPS_SQL),
    (quality.rebuild_valid_accounts, quality.REBUILD_VALID_ACCOUNTS_SQL),
    (maintenance.update_by_key, maintenance.UPDATE_BY_KEY_SQL),
    (maintenance.propagate_user_state, maintenance.PROPAGATE_USER_STATE_SQL),
    (maintenance.rotate_passwords, maintenance.ROTATE_PASSWORDS_SQL),
    (maintenance.apply_password_requests, maintenance.APPLY_PASSWORD_REQUESTS_SQL),
    (maintenance.force_password_reset, maintenance.FORCE_PASSWORD_RESET_SQL),
    (maintenance.set_active_flag, maintenance.SET_ACTIVE_FLAG_SQL),
    (maintenance.attempt_log, maintenance.ATTEMPT_LOG_SQL),
    (maintenance.apply_flag_requests_with_log, maintenance.APPLY_FLAG_REQUESTS_WITH_LOG_SQL),
    (maintenance.apply_state_requests, maintenance.APPLY_STATE_REQUESTS_SQL),
    (maintenance.cascade_delete, maintenance.CASCADE_DELETE_SQL),
    (maintenance.cascade_rekey, maintenance.CASCADE_REKEY_SQL),
    (maintenance.credential_state_history, maintenance.CREDENTIAL_STATE_HISTORY_SQL),
    (maintenance.nightly_account_update, maintenance.NIGHTLY_ACCOUNT_UPDATE_SQL),
    (in_place.nightly_update_in_place, maintenance.NIGHTLY_ACCOUNT_UPDATE_SQL),
    (maintenance.request_outcomes, maintenance.REQUEST_OUTCOMES_SQL),
    (quality.merge_duplicate_accounts, quality.MERGE_DUPLICATE_ACCOUNTS_SQL),
    (history.user_version_history, history.USER_VERSION_HISTORY_SQL),
    (history.lock_order_conflicts, history.LOCK_ORDER_CONFLICTS_SQL),
    (history.apply_committed, history.APPLY_COMMITTED_SQL),
    (history.snapshot_as_of, history.SNAPSHOT_AS_OF_SQL),
    (history.read_committed, history.READ_COMMITTED_SQL),
    (history.apply_change_log, history.APPLY_CHANGE_LOG_SQL),
    (history.resume_change_log_apply, history.APPLY_CHANGE_LOG_SQL),
    (loads.apply_defaults, loads.APPLY_DEFAULTS_SQL),
    (loads.assign_ids_job, loads.ASSIGN_IDS_SQL),
    (loads.signup_duplicates_report, loads.SIGNUP_DUPLICATES_REPORT_SQL),
    (loads.users_not_loaded, loads.USERS_NOT_LOADED_SQL),
    (loads.generate_users, loads.GENERATE_USERS_SQL),
    (loads.generate_credentials, loads.GENERATE_CREDENTIALS_SQL),
    (loads.read_table_job, loads.READ_TABLE_SQL),
    (loads.write_table_job, loads.READ_TABLE_SQL),
    (loads.write_clustered, loads.WRITE_CLUSTERED_SQL),
    (loads.write_clustered_users, loads.WRITE_CLUSTERED_USERS_SQL),
    (loads.write_credentials_on_curve, loads.WRITE_CREDENTIALS_ON_CURVE_SQL),
    (loads.bulk_load_accounts, loads.BULK_LOAD_ACCOUNTS_SQL),
    (loads.load_signups, loads.LOAD_SIGNUPS_SQL),
    (loads.entry_latest_changes, loads.ENTRY_LATEST_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


TIME_CASES = [
    (reports.date_functions, reports.DATE_FUNCTIONS_SQL),
    (reports.logins_by_state, reports.LOGINS_BY_STATE_SQL),
    (reports.logins_by_day_and_state, reports.LOGINS_BY_DAY_AND_STATE_SQL),
    (reports.logins_between, reports.LOGINS_BETWEEN_SQL),
    (reports.password_age_by_state, reports.PASSWORD_AGE_BY_STATE_SQL),
    (reports.stale_active_credentials, reports.STALE_ACTIVE_CREDENTIALS_SQL),
    (maintenance.rotate_passwords, maintenance.ROTATE_PASSWORDS_SQL),
    (loads.apply_defaults, loads.APPLY_DEFAULTS_SQL),
    (loads.generate_users, loads.GENERATE_USERS_SQL),
    (loads.generate_credentials, loads.GENERATE_CREDENTIALS_SQL),
    (loads.entry_latest_changes, loads.ENTRY_LATEST_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_CASES, ids=[c[0].__name__ for c in TIME_CASES])
def test_time_results_do_not_depend_on_the_session_zone(spark, sf001, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same_rows(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
