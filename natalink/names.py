"""Column names and keys shared across the project."""

ROW = "row_no"
YEAR = "anio"
HOUSEHOLD = "id_hogar"
MEMBER = "id_miembro_hogar"
WOMAN = "id_cuestionario_mujer"
BIRTH = "id_nacimiento"
BIRTH_ROW = "birth_row"
PROVINCE = "ubigeo_prov"
DISTANCE = "distance_km_capital_province"
SEX = "sexo_bebe"
WEIGHT = "peso_bebe_nacimiento_gr"
LABEL = "bajo_peso"
COPIES = "n_copies"
METADATA_COLUMNS = (ROW, BIRTH_ROW, COPIES, "split")

# IDs are reused for different people across years, so every key includes the year.
HOUSEHOLD_KEY = (YEAR, HOUSEHOLD)
MEMBER_KEY = (YEAR, HOUSEHOLD, MEMBER)
WOMAN_KEY = (YEAR, WOMAN)
BIRTH_KEY = (YEAR, WOMAN, BIRTH)

IDS = (HOUSEHOLD, MEMBER, WOMAN, BIRTH)
BIRTH_IDENTITY = (BIRTH_ROW, YEAR, *IDS)

# Columns of the examples table that samplers and models expect. One table can hold several
# cohorts, such as cross-validation folds, which are then processed in the same Spark jobs.
COHORT = "cohort"
ROW_ID = "row_id"
FEATURES = "features"
EXAMPLE_COLUMNS = (COHORT, ROW_ID, LABEL, FEATURES)
