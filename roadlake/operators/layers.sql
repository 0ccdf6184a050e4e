-- Reference statement of the layer rules in DuckDB SQL, over the views
-- ingest_batches and raw_records. Every layer is a CTE; a query appends its
-- final SELECT. Means and percentages use integer arithmetic so half-up
-- rounding is exact, matching the decimal arithmetic of the Spark jobs.
WITH
raw_once AS (
  SELECT DISTINCT batch_id, source_row_number, source_payload, ingested_at FROM raw_records
),
staged_text AS (
  SELECT
    r.batch_id, r.source_row_number, r.ingested_at,
    b.bron_object_key, b.bron_bestandsnaam, b.bron_checksum_sha256,
    b.ingestietijdstip AS batch_ingestietijdstip,
    nullif(trim(r.source_payload['id_meetlocatie'], ' '), '') AS id_meetlocatie,
    nullif(trim(r.source_payload['ndw_index'], ' '), '') AS ndw_index,
    nullif(trim(r.source_payload['start_meetperiode'], ' '), '') AS start_meetperiode,
    nullif(trim(r.source_payload['eind_meetperiode'], ' '), '') AS eind_meetperiode,
    nullif(trim(r.source_payload['rijstrook_rijbaan'], ' '), '') AS rijstrook_rijbaan,
    nullif(trim(r.source_payload['voertuigcategorie'], ' '), '') AS voertuigcategorie,
    nullif(trim(r.source_payload['gem_intensiteit'], ' '), '') AS gem_intensiteit,
    nullif(trim(r.source_payload['gem_snelheid'], ' '), '') AS gem_snelheid,
    nullif(trim(r.source_payload['gewogen_gem_snelheid'], ' '), '') AS gewogen_gem_snelheid,
    nullif(trim(r.source_payload['waarnemingen_intensiteit'], ' '), '') AS waarnemingen_intensiteit,
    nullif(trim(r.source_payload['waarnemingen_snelheid'], ' '), '') AS waarnemingen_snelheid,
    nullif(trim(r.source_payload['gebruikte_minuten_intensiteit'], ' '), '') AS gebruikte_minuten_intensiteit,
    nullif(trim(r.source_payload['gebruikte_minuten_snelheid'], ' '), '') AS gebruikte_minuten_snelheid,
    nullif(trim(r.source_payload['data_error_intensiteit'], ' '), '') AS data_error_intensiteit,
    nullif(trim(r.source_payload['data_error_snelheid'], ' '), '') AS data_error_snelheid,
    nullif(trim(r.source_payload['technical_exclusion'], ' '), '') AS technical_exclusion,
    nullif(trim(r.source_payload['traffic_flow_deviation_exclusions'], ' '), '') AS traffic_flow_deviation_exclusions
  FROM raw_once r JOIN ingest_batches b ON r.batch_id = b.batch_id
  WHERE b.status = 'loaded'
),
staged AS (
  SELECT
    md5(batch_id || ':' || cast(source_row_number AS VARCHAR)) AS bronze_record_id,
    batch_id, source_row_number, bron_object_key, bron_bestandsnaam, bron_checksum_sha256,
    batch_ingestietijdstip, ingested_at, id_meetlocatie, ndw_index,
    cast(start_meetperiode AS TIMESTAMP) AS start_meetperiode,
    cast(eind_meetperiode AS TIMESTAMP) AS eind_meetperiode,
    cast(waarnemingen_intensiteit AS DECIMAL(18,6)) AS waarnemingen_intensiteit,
    cast(waarnemingen_snelheid AS DECIMAL(18,6)) AS waarnemingen_snelheid,
    cast(gebruikte_minuten_intensiteit AS DECIMAL(18,6)) AS gebruikte_minuten_intensiteit,
    cast(gebruikte_minuten_snelheid AS DECIMAL(18,6)) AS gebruikte_minuten_snelheid,
    cast(data_error_snelheid AS SMALLINT) AS data_error_snelheid,
    cast(data_error_intensiteit AS SMALLINT) AS data_error_intensiteit,
    cast(gem_intensiteit AS DECIMAL(18,6)) AS gem_intensiteit_raw,
    cast(gem_snelheid AS DECIMAL(18,6)) AS gem_snelheid_raw,
    cast(gewogen_gem_snelheid AS DECIMAL(18,6)) AS gewogen_gem_snelheid_raw,
    rijstrook_rijbaan, voertuigcategorie, technical_exclusion, traffic_flow_deviation_exclusions,
    CASE WHEN cast(gem_intensiteit AS DECIMAL(18,6)) >= 0 THEN cast(gem_intensiteit AS DECIMAL(18,6)) END AS gem_intensiteit,
    CASE WHEN cast(gem_snelheid AS DECIMAL(18,6)) >= 0 THEN cast(gem_snelheid AS DECIMAL(18,6)) END AS gem_snelheid,
    CASE WHEN cast(gewogen_gem_snelheid AS DECIMAL(18,6)) >= 0 THEN cast(gewogen_gem_snelheid AS DECIMAL(18,6)) END AS gewogen_gem_snelheid,
    coalesce(list_contains(string_split(technical_exclusion, ','), 'i'), false) AS intensiteit_technisch_uitgesloten,
    coalesce(list_contains(string_split(technical_exclusion, ','), 'v'), false) AS snelheid_technisch_uitgesloten,
    coalesce(list_contains(string_split(technical_exclusion, ','), 'cat'), false) AS categorie_technisch_uitgesloten
  FROM staged_text
),
silver AS (
  SELECT *,
    cast(start_meetperiode AS DATE) AS meetdatum,
    cast(hour(start_meetperiode) AS SMALLINT) AS meetuur,
    CASE
      WHEN technical_exclusion IS NOT NULL THEN 'technisch_uitgesloten'
      WHEN data_error_intensiteit = 1 OR data_error_snelheid = 1 THEN 'datafout'
      WHEN gem_intensiteit IS NULL AND gem_snelheid IS NULL THEN 'geen_meting'
      WHEN gem_intensiteit IS NULL OR gem_snelheid IS NULL THEN 'gedeeltelijke_meting'
      ELSE 'bruikbaar'
    END AS kwaliteitsstatus,
    (gem_intensiteit IS NOT NULL AND coalesce(data_error_intensiteit, 0) = 0 AND NOT intensiteit_technisch_uitgesloten) AS intensiteit_bruikbaar,
    (gem_snelheid IS NOT NULL AND coalesce(data_error_snelheid, 0) = 0 AND NOT snelheid_technisch_uitgesloten) AS snelheid_bruikbaar
  FROM staged
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_meetlocatie, ndw_index, start_meetperiode, eind_meetperiode, rijstrook_rijbaan, voertuigcategorie
    ORDER BY batch_ingestietijdstip DESC NULLS LAST, source_row_number DESC NULLS LAST, batch_id DESC NULLS LAST
  ) AS version_rank
  FROM silver
  WHERE bron_bestandsnaam IS DISTINCT FROM 'ndw_intensiteit_snelheid_test.csv'
),
fact AS (
  SELECT
    md5(to_json([id_meetlocatie, ndw_index, cast(start_meetperiode AS VARCHAR), cast(eind_meetperiode AS VARCHAR),
                 rijstrook_rijbaan, voertuigcategorie])) AS gold_record_id,
    bronze_record_id, batch_id, source_row_number, bron_object_key, bron_bestandsnaam, batch_ingestietijdstip,
    id_meetlocatie, ndw_index, start_meetperiode, eind_meetperiode, meetdatum, meetuur,
    cast((epoch_us(eind_meetperiode) - epoch_us(start_meetperiode)) AS DECIMAL(38,6)) / 60000000 AS meetduur_raw,
    rijstrook_rijbaan, voertuigcategorie,
    coalesce(voertuigcategorie = 'anyVehicle', false) AS is_totaalverkeer,
    gem_intensiteit, gem_snelheid, gewogen_gem_snelheid, waarnemingen_intensiteit, waarnemingen_snelheid,
    gebruikte_minuten_intensiteit, gebruikte_minuten_snelheid, intensiteit_bruikbaar, snelheid_bruikbaar,
    kwaliteitsstatus, data_error_intensiteit, data_error_snelheid, technical_exclusion, traffic_flow_deviation_exclusions
  FROM ranked WHERE version_rank = 1
),
fact_flags AS (
  SELECT *, cast(meetduur_raw AS DECIMAL(18,6)) AS meetduur_minuten,
         cast(meetduur_raw AS DECIMAL(18,6)) = 60 AS is_volledig_uur
  FROM fact
),
measured AS (
  SELECT *,
    coalesce(is_volledig_uur, false) AS f_full,
    coalesce(is_volledig_uur AND intensiteit_bruikbaar, false) AS f_flow,
    coalesce(is_volledig_uur AND snelheid_bruikbaar, false) AS f_speed,
    coalesce(is_volledig_uur AND snelheid_bruikbaar AND waarnemingen_snelheid > 0, false) AS f_weighted
  FROM fact_flags
),
daily_parts AS (
  SELECT meetdatum, id_meetlocatie, ndw_index, rijstrook_rijbaan, voertuigcategorie, is_totaalverkeer,
    count(*) AS aantal_geleverde_tijdvakken,
    count(*) FILTER (WHERE f_full) AS aantal_volledige_uurvakken,
    count(*) FILTER (WHERE f_flow) AS aantal_uurvakken_intensiteit_bruikbaar,
    count(*) FILTER (WHERE f_speed) AS aantal_uurvakken_snelheid_bruikbaar,
    sum(gem_intensiteit) FILTER (WHERE f_flow) AS som_uurintensiteit,
    sum(gem_snelheid) FILTER (WHERE f_speed) AS som_snelheid,
    cast(sum(coalesce(gewogen_gem_snelheid, gem_snelheid) * waarnemingen_snelheid) FILTER (WHERE f_weighted) AS DECIMAL(38,6)) AS snelheid_gewogen_teller,
    sum(waarnemingen_snelheid) FILTER (WHERE f_weighted) AS snelheid_gewicht,
    count(*) FILTER (WHERE kwaliteitsstatus = 'datafout') AS aantal_datafouten,
    count(*) FILTER (WHERE kwaliteitsstatus = 'technisch_uitgesloten') AS aantal_technische_uitsluitingen
  FROM measured
  GROUP BY ALL
),
daily_exact AS (
  SELECT *,
    -- half-up rounding of a non-negative ratio to 6 decimals, in integers
    cast(((2 * cast(som_uurintensiteit * 1000000 AS HUGEINT) * 1000000 + aantal_uurvakken_intensiteit_bruikbaar * 1000000)
          // nullif(2 * aantal_uurvakken_intensiteit_bruikbaar * 1000000, 0)) AS DECIMAL(38,0)) / 1000000 AS mean_flow6,
    cast(((2 * cast(som_snelheid * 1000000 AS HUGEINT) * 1000000 + aantal_uurvakken_snelheid_bruikbaar * 1000000)
          // nullif(2 * aantal_uurvakken_snelheid_bruikbaar * 1000000, 0)) AS DECIMAL(38,0)) / 1000000 AS mean_speed6,
    cast(((2 * cast(snelheid_gewogen_teller * 1000000 AS HUGEINT) * 1000000 + cast(snelheid_gewicht * 1000000 AS HUGEINT))
          // nullif(2 * cast(snelheid_gewicht * 1000000 AS HUGEINT), 0)) AS DECIMAL(38,0)) / 1000000 AS mean_weighted6,
    cast(((20000 * aantal_uurvakken_intensiteit_bruikbaar + aantal_volledige_uurvakken) // (2 * nullif(aantal_volledige_uurvakken, 0))) / 100.0 AS DECIMAL(5,2)) AS pct_flow,
    cast(((20000 * aantal_uurvakken_snelheid_bruikbaar + aantal_volledige_uurvakken) // (2 * nullif(aantal_volledige_uurvakken, 0))) / 100.0 AS DECIMAL(5,2)) AS pct_speed
  FROM daily_parts
),
daily_totals AS (
  SELECT meetdatum,
    cast(year(meetdatum) AS SMALLINT) AS meetjaar, cast(month(meetdatum) AS SMALLINT) AS meetmaand,
    cast(week(meetdatum) AS SMALLINT) AS iso_week, cast(isodow(meetdatum) AS SMALLINT) AS weekdag_iso,
    id_meetlocatie, ndw_index, rijstrook_rijbaan,
    cast(sum(aantal_geleverde_tijdvakken) AS BIGINT) AS aantal_geleverde_tijdvakken,
    cast(sum(aantal_volledige_uurvakken) AS BIGINT) AS aantal_volledige_uurvakken,
    cast(sum(aantal_uurvakken_intensiteit_bruikbaar) AS BIGINT) AS aantal_uurvakken_intensiteit_bruikbaar,
    cast(sum(aantal_uurvakken_snelheid_bruikbaar) AS BIGINT) AS aantal_uurvakken_snelheid_bruikbaar,
    cast(sum(som_uurintensiteit) AS DECIMAL(28,6)) AS som_uurintensiteit,
    cast(any_value(mean_flow6) AS DECIMAL(18,6)) AS gemiddelde_uurintensiteit,
    cast(any_value(mean_speed6) AS DECIMAL(18,6)) AS gemiddelde_snelheid_ongewogen,
    cast(sum(snelheid_gewogen_teller) AS DECIMAL(38,6)) AS snelheid_gewogen_teller,
    cast(sum(snelheid_gewicht) AS DECIMAL(28,6)) AS snelheid_gewicht,
    cast(any_value(mean_weighted6) AS DECIMAL(18,6)) AS gemiddelde_snelheid_gewogen,
    any_value(pct_flow) AS dekking_intensiteit_pct,
    any_value(pct_speed) AS dekking_snelheid_pct,
    cast(sum(aantal_datafouten) AS BIGINT) AS aantal_datafouten,
    cast(sum(aantal_technische_uitsluitingen) AS BIGINT) AS aantal_technische_uitsluitingen
  FROM daily_exact WHERE is_totaalverkeer
  GROUP BY meetdatum, id_meetlocatie, ndw_index, rijstrook_rijbaan
),
daily_by_category AS (
  SELECT meetdatum,
    cast(year(meetdatum) AS SMALLINT) AS meetjaar, cast(month(meetdatum) AS SMALLINT) AS meetmaand,
    cast(week(meetdatum) AS SMALLINT) AS iso_week, cast(isodow(meetdatum) AS SMALLINT) AS weekdag_iso,
    id_meetlocatie, ndw_index, rijstrook_rijbaan, voertuigcategorie,
    cast(aantal_geleverde_tijdvakken AS BIGINT) AS aantal_geleverde_tijdvakken,
    cast(aantal_uurvakken_intensiteit_bruikbaar AS BIGINT) AS aantal_uurvakken_intensiteit_bruikbaar,
    cast(som_uurintensiteit AS DECIMAL(28,6)) AS som_uurintensiteit,
    cast(mean_flow6 AS DECIMAL(18,6)) AS gemiddelde_uurintensiteit,
    cast(mean_speed6 AS DECIMAL(18,6)) AS gemiddelde_snelheid_ongewogen,
    cast(snelheid_gewogen_teller AS DECIMAL(38,6)) AS snelheid_gewogen_teller,
    cast(snelheid_gewicht AS DECIMAL(28,6)) AS snelheid_gewicht,
    pct_flow AS dekking_intensiteit_pct,
    pct_speed AS dekking_snelheid_pct
  FROM daily_exact WHERE voertuigcategorie IS NOT NULL AND NOT is_totaalverkeer
),
daily_quality AS (
  SELECT meetdatum,
    count(*) AS aantal_geleverde_tijdvakken,
    count(*) FILTER (WHERE is_volledig_uur) AS aantal_volledige_uurvakken,
    count(*) FILTER (WHERE intensiteit_bruikbaar) AS aantal_intensiteit_bruikbaar,
    count(*) FILTER (WHERE snelheid_bruikbaar) AS aantal_snelheid_bruikbaar,
    count(*) FILTER (WHERE kwaliteitsstatus = 'geen_meting') AS aantal_zonder_meting,
    count(*) FILTER (WHERE kwaliteitsstatus = 'gedeeltelijke_meting') AS aantal_gedeeltelijke_metingen,
    count(*) FILTER (WHERE kwaliteitsstatus = 'datafout') AS aantal_datafouten,
    count(*) FILTER (WHERE kwaliteitsstatus = 'technisch_uitgesloten') AS aantal_technische_uitsluitingen,
    cast(((20000 * count(*) FILTER (WHERE intensiteit_bruikbaar) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS dekking_intensiteit_pct,
    cast(((20000 * count(*) FILTER (WHERE snelheid_bruikbaar) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS dekking_snelheid_pct
  FROM fact_flags WHERE is_totaalverkeer
  GROUP BY meetdatum
)
