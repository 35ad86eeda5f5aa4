SELECT DISTINCT * FROM car_data WHERE speed >= 315 AND drs = 12
