"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from countylens.sqltext import identifier

# The census counts these groups by sex, in columns such as wa_male and wa_female.
CENSUS_GROUPS = {
    "wa": "white",
    "ba": "black",
    "ia": "native_american",
    "aa": "asian",
    "na": "native_hawaiian_pacific_islander",
    "tom": "multi_ethnic",
    "h": "hispanic",
}

# Columns of a raw loan file. Ingestion adds the file name and load timestamp.
LOAN_FIELDS = {
    "loan_number": "bigint",
    "date_approved": "date",
    "processing_method": "string",
    "borrower_name": "string",
    "borrower_address": "string",
    "borrower_zip": "string",
    "business_type": "string",
    "naics_code": "string",
    "jobs_reported": "bigint",
    "project_state": "string",
    "project_county_name": "string",
    "rural_urban_indicator": "string",
    "originating_lender_id": "bigint",
    "originating_lender": "string",
    "term_months": "bigint",
    "loan_status": "string",
    "initial_approval_amount": "double",
    "current_approval_amount": "double",
    "payroll_proceed": "double",
    "forgiveness_amount": "double",
    "forgiveness_date": "date",
}

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "loans": {**LOAN_FIELDS, "filename": "string", "loaded_at": "timestamp"},
    "annual_wages": {
        "area_fips": "string",
        "own_code": "bigint",
        "industry_code": "string",
        "year": "bigint",
        "qtr": "string",
        "disclosure_code": "string",
        "annual_avg_estabs": "bigint",
        "annual_avg_emplvl": "bigint",
        "total_annual_wages": "bigint",
        "oty_annual_avg_emplvl_chg": "bigint",
    },
    "state_crosswalk": {
        "state": "bigint",
        "stusab": "string",
        "state_name": "string",
        "statens": "bigint",
    },
    "census_estimates": {
        "state": "bigint",
        "county": "bigint",
        "stname": "string",
        "ctyname": "string",
        "year": "bigint",
        "agegrp": "bigint",
        "tot_pop": "bigint",
        **{
            f"{group}_{sex}": "bigint"
            for group in CENSUS_GROUPS
            for sex in ("male", "female")
        },
    },
    "election_results": {
        "year": "bigint",
        "state_po": "string",
        "county_name": "string",
        "county_fips": "string",
        "candidate": "string",
        "party": "string",
        "mode": "string",
        "candidatevotes": "bigint",
    },
    "rural_urban_codes": {
        "fips": "bigint",
        "state": "string",
        "county_name": "string",
        "population_2010": "bigint",
        "rucc_2013": "bigint",
    },
    "area_titles": {"area_fips": "string", "area_title": "string"},
    "loan_files": {"filename": "string", "landed_at": "timestamp", "content": "binary"},
    "catalog_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "html": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )
