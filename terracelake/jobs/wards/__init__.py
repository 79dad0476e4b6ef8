"""Ward boundaries before and after the reform that merged wards."""
