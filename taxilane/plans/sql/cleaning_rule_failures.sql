SELECT 'negotiated_rate' AS rule, count_if(NOT r_negotiated_rate) AS rides FROM rule_flags
UNION ALL
SELECT 'max_speed' AS rule, count_if(NOT r_max_speed) AS rides FROM rule_flags
UNION ALL
SELECT 'inside_zones' AS rule, count_if(NOT r_inside_zones) AS rides FROM rule_flags
UNION ALL
SELECT 'gps_consistency' AS rule, count_if(NOT r_gps_consistency) AS rides FROM rule_flags
UNION ALL
SELECT 'has_passengers' AS rule, count_if(NOT r_has_passengers) AS rides FROM rule_flags
UNION ALL
SELECT 'positive_fare' AS rule, count_if(NOT r_positive_fare) AS rides FROM rule_flags
UNION ALL
SELECT 'max_duration' AS rule, count_if(NOT r_max_duration) AS rides FROM rule_flags
UNION ALL
SELECT 'min_speed' AS rule, count_if(NOT r_min_speed) AS rides FROM rule_flags
UNION ALL
SELECT 'kept', count_if(r_negotiated_rate AND r_max_speed AND r_inside_zones AND r_gps_consistency AND r_has_passengers AND r_positive_fare AND r_max_duration AND r_min_speed) FROM rule_flags
