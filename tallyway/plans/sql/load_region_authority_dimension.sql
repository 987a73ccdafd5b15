SELECT
    region_id, region_name, region_ons_code,
    local_authority_ons_code, local_authority_id, local_authority_name
FROM local_authorities JOIN traffic_regions USING (region_ons_code)
