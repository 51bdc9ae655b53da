-- The categories and codes of the households' text columns.
SELECT * EXCLUDE (fitted_on, fill) FROM {household_vocabularies} WHERE fitted_on = 'all years'
