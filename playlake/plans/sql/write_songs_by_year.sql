SELECT * FROM ${dim_songs}
