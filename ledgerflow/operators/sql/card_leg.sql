SELECT * FROM card_leg
