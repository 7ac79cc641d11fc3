SELECT feature_pos, borough, borough_code, area, priority FROM zone_order
