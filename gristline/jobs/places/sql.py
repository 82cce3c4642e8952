"""DuckDB SQL equivalents of the venue and postal queries that have exact results."""

from gristline.jobs.rentals.sql import CURRENT_ROOMS

VENUE_RESPONSE_FLATTEN = """
    WITH answers AS (
        SELECT response_id, json_extract(if(json_valid(body), body, '{}'), '$.response.groups[0].items[*]') AS items
        FROM web_responses WHERE content_type = 'application/json'
    )
    SELECT response_id, item_no, item ->> '$.venue.id' AS venue_id, item ->> '$.venue.name' AS name,
           item ->> '$.venue.categories[0].name' AS category,
           (item ->> '$.venue.location.lat')::double AS lat, (item ->> '$.venue.location.lng')::double AS lng
    FROM (SELECT response_id, unnest(range(len(items)))::int AS item_no, unnest(items) AS item FROM answers)
"""


def _nearby_venues_sql(origins: str, key: str) -> str:
    return f"""
        WITH venues AS (
            SELECT * FROM ({VENUE_RESPONSE_FLATTEN}) WHERE venue_id IS NOT NULL AND lat + lng IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY response_id DESC, item_no) = 1
        ), measured AS (
            SELECT {key}, venue_id, venues.name AS venue_name, category,
                   sin(radians(lat - latitude) / 2) ** 2
                   + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lng - longitude) / 2) ** 2 AS h,
                   2 * 6371000 * asin(sqrt(least(1, h))) AS distance_m
            FROM {origins} JOIN venues ON lat BETWEEN latitude - 0.005 AND latitude + 0.005
            WHERE longitude IS NOT NULL
        )
        SELECT {key},
               row_number() OVER (PARTITION BY {key} ORDER BY round(distance_m, 3), venue_id)::int AS rank,
               venue_id, venue_name, category, distance_m
        FROM measured WHERE distance_m <= 500 QUALIFY rank <= 100
    """


_POSTAL_COORDINATES = """(
    SELECT split_part(line, ',', 1) AS postal_code, try_cast(split_part(line, ',', 2) AS double) AS latitude,
           try_cast(split_part(line, ',', 3) AS double) AS longitude
    FROM (
        SELECT response_id, unnest(lines) AS line, unnest(range(len(lines))) AS position
        FROM (SELECT *, split(body, chr(10)) AS lines FROM web_responses WHERE content_type = 'text/csv')
    )
    WHERE position > 0 AND latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY response_id DESC, position) = 1
)"""

POSTAL_NEARBY_VENUES = _nearby_venues_sql(_POSTAL_COORDINATES, "postal_code")

LISTING_NEARBY_VENUES = _nearby_venues_sql(CURRENT_ROOMS, "room_id")

LISTING_VENUE_PROFILES = f"""
    SELECT * FROM (
        SELECT room_id, row_number() OVER (PARTITION BY room_id ORDER BY count(*) DESC, category)::int AS rank,
               category, count(*) AS n_venues, n_venues / sum(n_venues) OVER (PARTITION BY room_id) AS share
        FROM ({LISTING_NEARBY_VENUES}) WHERE category IS NOT NULL GROUP BY room_id, category
    )
    WHERE rank <= 10
"""

LISTING_TOP_CATEGORIES = f"""
    SELECT room_id, {", ".join(f"categories[{rank}] AS category_{rank}" for rank in range(1, 11))}
    FROM (SELECT room_id, list(category ORDER BY rank) AS categories FROM ({LISTING_VENUE_PROFILES}) GROUP BY ALL)
"""

# DuckDB has no general HTML entity decoder, so only apostrophes and ampersands are decoded.
POSTAL_AREAS_FROM_HTML = r"""
    WITH newest AS (
        SELECT * FROM web_responses WHERE body IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
    ), pieces AS (
        SELECT url, content_type, unnest(range(len(pieces))) AS position, unnest(pieces) AS piece FROM (
            SELECT *, if(content_type = 'text/csv', split(body, chr(10)), split(
                regexp_extract(body, '(?s)<table class="wikitable sortable">(.*?)</table>', 1), '</tr>')) AS pieces
            FROM newest
        )
    ), entries AS (
        SELECT url, position, [
            regexp_replace(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&#x27;', ''''), '&amp;', '&'),
                           '\s+$', '')
            FOR cell IN regexp_extract_all(piece, '(?s)<td[^>]*>(.*?)</td>', 1)
        ] AS cells
        FROM pieces WHERE content_type = 'text/html'
    ), coordinates AS (
        SELECT split_part(piece, ',', 1) AS postal_code, try_cast(split_part(piece, ',', 2) AS double) AS latitude,
               try_cast(split_part(piece, ',', 3) AS double) AS longitude
        FROM pieces WHERE content_type = 'text/csv' AND position > 0 AND latitude + longitude IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY url, position) = 1
    )
    SELECT postal_code, cells[2] AS borough,
           string_agg(if(cells[3] = 'Not assigned', cells[2], cells[3]), ', ' ORDER BY url, position)
               AS neighborhoods,
           latitude, longitude
    FROM entries JOIN coordinates ON postal_code = cells[1]
    WHERE len(cells) = 3 AND cells[2] <> 'Not assigned' GROUP BY ALL
"""
