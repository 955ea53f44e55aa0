SELECT * FROM choices WHERE results > 1
