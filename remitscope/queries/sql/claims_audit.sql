{{ place_summary }}
