"""Reference data for the surveillance programme: pathogens, drug panels, regions and year ranges.

Jobs take pathogens, panels and regions as DataFrames. The ``default_*`` functions supply them for
users who do not provide their own reference tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit
from pyspark.sql.types import StructType

from micspark import schemas

LAB_EVIDENCE = "Laboratory Method"
PREDICTED_EVIDENCE = "Computational Method"
UNKNOWN_ORGANISM = "Unknown"
TOTAL = "TOTAL"

MIC_UNIT = "mg/L"
ZONE_UNIT = "mm"
LEFT_CENSORED_SIGNS = ("<", "<=")
RIGHT_CENSORED_SIGNS = (">", ">=")

# Inclusive insertion year ranges for the dashboard filter and the yearly report.
DASHBOARD_YEARS = (2000, 2026)
REPORT_YEARS = (2010, 2026)

# The six ESKAPE pathogens: NCBI taxon id, label, and short name for file names.
PATHOGENS = (
    (1352, "Enterococcus faecium", "E_faecium"),
    (1280, "Staphylococcus aureus", "S_aureus"),
    (573, "Klebsiella pneumoniae", "K_pneumoniae"),
    (470, "Acinetobacter baumannii", "A_baumannii"),
    (287, "Pseudomonas aeruginosa", "P_aeruginosa"),
    (550, "Enterobacter cloacae", "E_cloacae"),
)

# Drugs per pathogen: the clinically critical ones, and those shown in the dashboard's heatmap.
DRUG_PANELS = {
    "clinical": {
        "Enterococcus faecium": ("ampicillin", "daptomycin", "linezolid", "vancomycin"),
        "Staphylococcus aureus": ("daptomycin", "linezolid", "oxacillin", "vancomycin"),
        "Klebsiella pneumoniae": ("colistin", "imipenem", "meropenem", "tigecycline"),
        "Acinetobacter baumannii": (
            "ciprofloxacin",
            "colistin",
            "imipenem",
            "meropenem",
        ),
        "Pseudomonas aeruginosa": (
            "ciprofloxacin",
            "colistin",
            "imipenem",
            "meropenem",
        ),
        "Enterobacter cloacae": (
            "ceftriaxone",
            "ciprofloxacin",
            "imipenem",
            "meropenem",
        ),
    },
    "heatmap": {
        "Enterococcus faecium": (
            "ampicillin",
            "daptomycin",
            "gentamicin",
            "linezolid",
            "teicoplanin",
            "vancomycin",
        ),
        "Staphylococcus aureus": (
            "ciprofloxacin",
            "daptomycin",
            "gentamicin",
            "linezolid",
            "oxacillin",
            "vancomycin",
        ),
        "Klebsiella pneumoniae": (
            "amikacin",
            "ciprofloxacin",
            "colistin",
            "gentamicin",
            "imipenem",
            "meropenem",
        ),
        "Acinetobacter baumannii": (
            "amikacin",
            "ciprofloxacin",
            "colistin",
            "gentamicin",
            "imipenem",
            "meropenem",
        ),
        "Pseudomonas aeruginosa": (
            "amikacin",
            "ciprofloxacin",
            "colistin",
            "imipenem",
            "meropenem",
            "tobramycin",
        ),
        "Enterobacter cloacae": (
            "amikacin",
            "ceftriaxone",
            "ciprofloxacin",
            "gentamicin",
            "imipenem",
            "meropenem",
        ),
    },
}

AFRICA = "Africa"

# The 54 African countries. isolation_country must match these spellings to be counted.
AFRICAN_COUNTRIES = (
    "Algeria",
    "Angola",
    "Benin",
    "Botswana",
    "Burkina Faso",
    "Burundi",
    "Cameroon",
    "Cape Verde",
    "Central African Republic",
    "Chad",
    "Comoros",
    "Congo",
    "Democratic Republic of the Congo",
    "Djibouti",
    "Egypt",
    "Equatorial Guinea",
    "Eritrea",
    "Eswatini",
    "Ethiopia",
    "Gabon",
    "Gambia",
    "Ghana",
    "Guinea",
    "Guinea-Bissau",
    "Ivory Coast",
    "Kenya",
    "Lesotho",
    "Liberia",
    "Libya",
    "Madagascar",
    "Malawi",
    "Mali",
    "Mauritania",
    "Mauritius",
    "Morocco",
    "Mozambique",
    "Namibia",
    "Niger",
    "Nigeria",
    "Rwanda",
    "Sao Tome and Principe",
    "Senegal",
    "Seychelles",
    "Sierra Leone",
    "Somalia",
    "South Africa",
    "South Sudan",
    "Sudan",
    "Tanzania",
    "Togo",
    "Tunisia",
    "Uganda",
    "Zambia",
    "Zimbabwe",
)

HEATMAP_DRUGS = tuple(
    sorted({drug for drugs in DRUG_PANELS["heatmap"].values() for drug in drugs})
)


def default_pathogens(spark: SparkSession) -> DataFrame:
    """Return the built-in pathogens with columns ``taxon_id, organism, short_name``."""
    return _create_literal_df(spark, list(PATHOGENS), schemas.PATHOGENS)


def default_drug_panels(spark: SparkSession) -> DataFrame:
    """Return the built-in drug panels with columns ``panel, organism, antibiotic``."""
    rows = [
        (panel, organism, drug)
        for panel, drugs_by_organism in DRUG_PANELS.items()
        for organism, drugs in drugs_by_organism.items()
        for drug in drugs
    ]
    return _create_literal_df(spark, rows, schemas.DRUG_PANELS)


def default_region_countries(spark: SparkSession) -> DataFrame:
    """Return the built-in region lookup table with columns ``country, region_name``."""
    return _create_literal_df(
        spark,
        [(country, AFRICA) for country in AFRICAN_COUNTRIES],
        schemas.REGION_COUNTRIES,
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from literals to give the optimizer a size estimate, which it lacks for a Python list."""
    columns = [lit(list(values)) for values in zip(*rows)]
    return spark.range(1).select(
        inline(arrays_zip(*columns).cast(f"array<{schema.simpleString()}>"))
    )
