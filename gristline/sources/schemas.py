"""Declared schemas of the raw tables. The first column of each is its row key."""

SCHEMAS = {
    "subscribers": """
        row_id bigint, customer_id bigint, last_name string, first_name string, dob string, city string,
        state string, country_name string, gender string""",
    "invoices": "invoice_id bigint, customer_id bigint, invoice_item_id bigint, invoice_item string",
    "stream_events": """
        event_no bigint, customer_id bigint, stream_id bigint, stream_date date, subscription_stopped int""",
    "prediction_log": """
        unique_id string, logged_at timestamp_ntz, model_version string, y_pred int, y_proba array<double>,
        runtime string, country string, subscriber_type string, age int, num_streams int,
        site_version string, y_true int""",
    "requests": """
        unique_id string, logged_at timestamp_ntz, country string, subscriber_type string, age int,
        num_streams int""",
    "labelled_requests": """
        unique_id string, logged_at timestamp_ntz, country string, subscriber_type string, age int,
        num_streams int, y_true int""",
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "rating_pairs": "user_id bigint, movie_id bigint",
    "weather_hourly": """
        obs_id bigint, station string, observed_at timestamp_ntz, elevation double, wind_speed string,
        wind_direction string, station_pressure string, pressure_tendency int, precip string,
        humidity string, temp_c string""",
    "washer_readings": """
        reading_id bigint, machine_id bigint, ts bigint, temperature int, voltage int, flowrate int,
        frequency int, hardness int, speed int""",
    "motion_samples": "sample_id bigint, x int, y int, z int, source string, activity string",
    "motion_points": "sample_id bigint, x int, y int, z int",
    "listings": """
        row_id bigint, room_id bigint, survey_id bigint, host_id bigint, name string, room_type string,
        city string, borough string, neighborhood string, reviews int, overall_satisfaction double,
        accommodates int, bedrooms double, bathrooms double, price double, minstay int, latitude double,
        longitude double, last_modified timestamp_ntz""",
    "web_responses": """
        response_id bigint, url string, content_type string, fetched_at timestamp_ntz, body string""",
    "image_files": "path string, height int, width int, channels int, pixels array<smallint>",
    "network_layers": """
        layer_id bigint, network string, input_size int, layer_no int, stride int, has_shortcut int, has_pooling int,
        weights array<double>, bias array<double>""",
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "lexicon": "form string, lemma string",
}

# Tables whose text columns may contain line breaks, which makes their CSV files non-splittable.
FREE_TEXT_TABLES = frozenset(
    {"subscribers", "movies", "listings", "web_responses", "documents"}
)
