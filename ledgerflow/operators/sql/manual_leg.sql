SELECT * FROM manual_leg
