"""Dashboard reports. Each is a function that takes a :class:`~loanscape.ledger.Snapshot`."""

from loanscape.reports import countries, details, kpis, loans

# Reports on each dashboard page, in display order.
PAGES = {
    "kpis": (kpis.latest_period, kpis.portfolio_kpis),
    "loans": (
        loans.loans_year_to_date,
        loans.loans_change_per_year,
        loans.loans_running_total,
        loans.loans_by_type,
        loans.loans_by_status_group,
        loans.loans_by_status,
    ),
    "countries": (
        countries.loans_by_country,
        countries.countries_per_year,
        countries.exposure_by_region,
        countries.exposure_by_country,
    ),
    "details": (
        details.recent_approvals,
        details.recent_disbursements,
        details.upcoming_maturities,
    ),
}

# Unique key column of each report. Reports not listed here return a single row.
KEYS = {
    loans.loans_change_per_year: "year_approval",
    loans.loans_running_total: "year_approval",
    loans.loans_by_type: "loan_type",
    loans.loans_by_status_group: "status_group",
    loans.loans_by_status: "loan_status",
    countries.loans_by_country: "country_code",
    countries.countries_per_year: "year_approval",
    countries.exposure_by_region: "region",
    countries.exposure_by_country: "country_code",
    details.recent_approvals: "loan_number",
    details.recent_disbursements: "loan_number",
    details.upcoming_maturities: "loan_number",
}
