SELECT prepared.* EXCLUDE (is_whole), threshold
FROM prepared, norms WHERE isfinite(pm25) AND pm25 > threshold
