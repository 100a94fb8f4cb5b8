SELECT * FROM house_sales
