-- include: latest_reading_per_beach_rows
