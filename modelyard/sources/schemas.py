"""Input table schemas. Each table is stored as ``<data_dir>/<table>.parquet``.

Tables with a target are the union of their train and test files; rows to score have a null target.
"""

PURCHASES = """
    row_id bigint, user_id bigint, product_id string, gender string, age string, occupation int,
    city_category string, stay_in_current_city_years string, marital_status int,
    product_category_1 int, product_category_2 int, product_category_3 int, purchase int
"""

OUTLET_SALES = """
    row_id bigint, item_identifier string, item_weight double, item_fat_content string,
    item_visibility double, item_type string, item_mrp double, outlet_identifier string,
    outlet_establishment_year int, outlet_size string, outlet_location_type string,
    outlet_type string, item_outlet_sales double
"""

LOAN_APPLICATIONS = """
    loan_id string, gender string, married string, dependents string, education string,
    self_employed string, applicant_income int, coapplicant_income double, loan_amount double,
    loan_amount_term double, credit_history int, property_area string, loan_status string
"""

CENSUS_RECORDS = """
    row_id bigint, split string, age int, wage_per_hour int, capital_gains int,
    capital_losses int, dividend_from_stocks int, weeks_worked int, employer_size int,
    survey_year int, class_of_worker string, education string, marital_status string,
    industry string, sex string, birth_country string, previous_region string, income_level string
"""

PASSENGERS = """
    passenger_id bigint, survived int, pclass int, name string, sex string, age double,
    sibsp int, parch int, ticket string, fare double, cabin string, embarked string
"""

REVIEWS = "review_id bigint, review string, sentiment int"

# One row per delivery of a post; the payload is a raw JSON line.
POSTS = "post_id bigint, created_at timestamp_ntz, payload string"

# ``src`` is the source language of reviews and posts; ``dst`` is the translation target.
WORD_VECTORS = "word string, lang string, vector array<float>"
WORD_VECTOR_SIZE = 50

# Lines from small text files: stop_words, lemmas, subwords, searches, pairs_train, pairs_test.
WORD_LISTS = "list_name string, line_no int, line string"

# Decoded images; pixels are ordered by row, then column, then channel.
IMAGE_FILES = """
    path string, modified_at timestamp_ntz, height int, width int, channels int,
    pixels array<smallint>
"""

IMAGE_ANNOTATIONS = "path string, label int, box struct<x: int, y: int, w: int, h: int>"

# Model output logged per example and epoch: a binary classification score or per-class logits.
EPOCH_OUTPUTS = """
    run_id bigint, epoch int, phase string, example_id bigint, label int, score double,
    logits array<float>, logged_at timestamp_ntz
"""
